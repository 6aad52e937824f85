WITH counts AS (
    SELECT dataset_type, count(*) AS n, count(COLUMNS(* EXCLUDE (dataset_type))) FROM clean_rows GROUP BY dataset_type
)
SELECT dataset_type, row_number() OVER (PARTITION BY dataset_type ORDER BY present, column_name)::INT AS null_rank,
    column_name, n - present AS null_rows, (n - present) / n * 100 AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset_type, n)) INTO NAME column_name VALUE present)
WHERE present < n
