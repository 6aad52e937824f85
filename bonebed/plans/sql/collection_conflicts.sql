WITH votes AS (
    SELECT collection_no, column_name, label, count(*) AS n
    FROM clean_rows UNPIVOT (label FOR column_name IN (formation, geological_group, cc))
    WHERE collection_no IS NOT NULL AND label <> 'Unknown' GROUP BY ALL
)
SELECT collection_no, column_name, count(*) AS distinct_values, first(label ORDER BY n DESC, label) AS majority_value,
    max(n) AS majority_rows, (sum(n) - max(n))::BIGINT AS dissenting_rows
FROM votes GROUP BY ALL HAVING count(*) > 1
