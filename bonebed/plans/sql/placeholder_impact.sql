WITH audited AS (
    SELECT 'Dinosauria' AS dataset_type, unnest(['taxon_order', 'family']) AS column_name
    UNION ALL
    SELECT 'Plantae', unnest(['phylum', 'class', 'taxon_order', 'family'])
), cells AS (
    SELECT * FROM raw_rows UNPIVOT INCLUDE NULLS (label FOR column_name IN (phylum, class, taxon_order, family))
)
SELECT dataset_type, column_name, count(occurrence_no) - count(label) AS null_rows,
    count(*) FILTER (label LIKE 'NO\_%\_SPECIFIED' ESCAPE '\') AS placeholder_rows,
    null_rows / nullif(count(occurrence_no), 0) * 100 AS before_pct,
    (null_rows + placeholder_rows) / nullif(count(occurrence_no), 0) * 100 AS after_pct
FROM audited LEFT JOIN cells USING (dataset_type, column_name) GROUP BY dataset_type, column_name
