SELECT slicer_no, board,
    row_number() OVER (PARTITION BY slicer_no, board ORDER BY count(*) DESC, label)::INTEGER AS rank_no,
    label, count(*) AS occurrences,
    count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences
FROM (
    SELECT slicer_no, dataset_type, unnest(['cc', 'genus', 'family']) AS board, unnest([cc, genus, family]) AS label
    FROM selected_facts
)
WHERE label <> 'Unknown'
GROUP BY slicer_no, board, label
QUALIFY rank_no <= 10
