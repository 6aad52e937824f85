SELECT dataset_type, board,
    row_number() OVER (PARTITION BY dataset_type, board ORDER BY count(*) DESC, label)::INT AS rank_no,
    label, count(*) AS occurrences
FROM matched_facts UNPIVOT (label FOR board IN (cc, genus, family))
WHERE dataset_type IN ('Dinosauria', 'Plantae') AND label <> 'Unknown'
GROUP BY dataset_type, board, label QUALIFY rank_no <= 10
