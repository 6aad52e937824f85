WITH related AS (
    SELECT unnest(['formation', 'geological_group', 'member']) AS name, 'rock' AS kind
    UNION ALL
    SELECT unnest(['class', 'taxon_order', 'family', 'genus']), 'rank'
), gaps AS (
    SELECT dataset_type, [
        if(formation IS NULL, 'formation', ''), if(geological_group IS NULL, 'geological_group', ''),
        if(member IS NULL, 'member', ''), if(class IS NULL, 'class', ''), if(taxon_order IS NULL, 'taxon_order', ''),
        if(family IS NULL, 'family', ''), if(genus IS NULL, 'genus', '')
    ] AS absent
    FROM raw_rows
)
SELECT dataset_type, a.name AS missing_column, b.name AS other_column,
    count(*) FILTER (list_contains(absent, a.name)) AS missing_rows,
    count(*) FILTER (list_has_all(absent, [a.name, b.name])) AS both_missing_rows,
    both_missing_rows / nullif(missing_rows, 0) * 100 AS both_pct
FROM related a JOIN related b ON a.kind = b.kind AND a.name <> b.name
CROSS JOIN all_datasets LEFT JOIN gaps USING (dataset_type)
GROUP BY dataset_type, a.name, b.name
