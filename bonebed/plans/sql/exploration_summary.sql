WITH different AS (SELECT dataset_type, count(*) AS n FROM (SELECT DISTINCT * FROM raw_rows) GROUP BY ALL)
SELECT dataset_type, count(occurrence_no) AS n_rows, 38 AS n_columns,
    n_rows - coalesce(any_value(different.n), 0) AS repeated_rows, count(DISTINCT occurrence_no) AS distinct_ids,
    count(lat + lng) AS coord_rows, coord_rows / nullif(n_rows, 0) * 100 AS coord_pct,
    count(*) FILTER (class = 'Aves') AS aves_rows, aves_rows / nullif(n_rows, 0) * 100 AS aves_pct,
    count(DISTINCT cc) AS countries, count(DISTINCT early_interval) AS intervals
FROM all_datasets LEFT JOIN raw_rows USING (dataset_type) LEFT JOIN different USING (dataset_type)
GROUP BY dataset_type
