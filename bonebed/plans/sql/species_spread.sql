WITH species AS (
    SELECT *, lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AS mapped
    FROM clean_rows WHERE accepted_rank = 'species' AND accepted_name IS NOT NULL
)
SELECT dataset_type, accepted_name, count(*) AS occurrences, count(DISTINCT cc) AS countries,
    count(DISTINCT collection_no) AS collections,
    count(DISTINCT (floor(lat / 5), floor(lng / 5))) FILTER (mapped) AS cells,
    max(lat) FILTER (mapped) - min(lat) FILTER (mapped) AS lat_span
FROM species GROUP BY ALL
