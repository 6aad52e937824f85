SELECT place_kind, place, period_group, count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences
FROM placed_rows GROUP BY ALL HAVING count(DISTINCT dataset_type) = 2
