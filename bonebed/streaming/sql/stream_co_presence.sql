SELECT collection_no, period_group, count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences
FROM clean_rows WHERE collection_no IS NOT NULL GROUP BY ALL HAVING count(DISTINCT dataset_type) = 2
