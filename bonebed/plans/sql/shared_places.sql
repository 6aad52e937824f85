SELECT place_kind, place, CASE
    WHEN count(DISTINCT dataset_type) = 2 THEN 'both'
    WHEN min(dataset_type) = 'Dinosauria' THEN 'dinos_only'
    ELSE 'plants_only'
END AS presence
FROM placed_rows GROUP BY ALL
