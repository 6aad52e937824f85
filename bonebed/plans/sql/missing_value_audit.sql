WITH counts AS (
    SELECT 'Dinosauria' AS dataset_type, count(*) AS n, count(COLUMNS(*)) FROM dinos
    UNION ALL
    SELECT 'Plantae', count(*), count(COLUMNS(*)) FROM plants
)
SELECT dataset_type, column_name,
    CASE
        WHEN suffix(column_name, '_no') THEN 'bigint'
        WHEN column_name IN ('max_ma', 'min_ma', 'lat', 'lng', 'altitude_value') THEN 'double'
        ELSE 'string'
    END AS data_type,
    non_null_rows, n - non_null_rows AS null_rows, null_rows / nullif(n, 0) * 100 AS null_pct,
    round_even(null_pct * 100, 0) / 100 AS rounded_pct,
    CASE WHEN null_rows > 0
        THEN row_number() OVER (PARTITION BY dataset_type ORDER BY non_null_rows, column_name)
    END::INT AS null_rank
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset_type, n)) INTO NAME column_name VALUE non_null_rows)
