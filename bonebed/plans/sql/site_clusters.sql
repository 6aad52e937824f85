WITH RECURSIVE points AS (
    SELECT DISTINCT collection_no, period_group, dataset_type, lat, lng FROM clean_rows
    WHERE collection_no IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), links AS (
    SELECT DISTINCT period_group, a.collection_no, b.collection_no AS reached
    FROM points a JOIN points b USING (period_group)
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
    ))) <= 2
), closure AS (
    SELECT * FROM links
    UNION
    SELECT c.period_group, c.collection_no, l.reached
    FROM closure c JOIN links l ON l.period_group = c.period_group AND l.collection_no = c.reached
), sites AS (
    SELECT collection_no, period_group, min(reached) AS cluster_no FROM closure GROUP BY ALL
), clusters AS (
    SELECT period_group, cluster_no, count(DISTINCT collection_no) AS cluster_sites,
        count(DISTINCT dataset_type) = 2 AS has_both
    FROM sites JOIN points USING (collection_no, period_group) GROUP BY ALL
)
SELECT collection_no, period_group, cluster_no, cluster_sites, has_both
FROM sites JOIN clusters USING (period_group, cluster_no)
