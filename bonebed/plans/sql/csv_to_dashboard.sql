-- cleans: ingested_rows
SELECT cc, period_group,
    count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences,
    count(DISTINCT collection_no) AS collections,
    count(DISTINCT (dataset_type, genus)) FILTER (genus <> 'Unknown') AS combined_genera
FROM loadable_rows GROUP BY ALL
