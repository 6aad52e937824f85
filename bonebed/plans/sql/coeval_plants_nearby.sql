WITH usable AS (
    SELECT dataset_type, collection_no, lat, lng, min_ma, max_ma, list(nullif(genus, 'Unknown')) AS genera
    FROM clean_rows
    WHERE collection_no IS NOT NULL AND min_ma <= max_ma AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    GROUP BY ALL
), neighbours AS (
    SELECT d.collection_no, p.collection_no AS plant_site, unnest(p.genera) AS genus FROM usable d, usable p
    WHERE d.dataset_type = 'Dinosauria' AND p.dataset_type = 'Plantae' AND d.min_ma <= p.max_ma AND p.min_ma <= d.max_ma
        AND 2 * 6371 * asin(least(1, sqrt(
            sin(radians(d.lat - p.lat) / 2) ^ 2
            + cos(radians(d.lat)) * cos(radians(p.lat)) * sin(radians(d.lng - p.lng) / 2) ^ 2
        ))) <= 10
)
SELECT collection_no, count(DISTINCT plant_site) AS plant_collections, count(DISTINCT genus) AS plant_genera
FROM (SELECT DISTINCT collection_no FROM usable WHERE dataset_type = 'Dinosauria')
LEFT JOIN neighbours USING (collection_no)
GROUP BY ALL
