WITH checks AS (
    SELECT 'unique' AS rule_name, 'occurrence_no' AS column_name, count(*) - count(DISTINCT occurrence_no) AS violations
    FROM clean_rows
    UNION ALL
    SELECT 'not_null', column_name, n - present
    FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM clean_rows) UNPIVOT (present FOR column_name IN (
        occurrence_no, collection_no, accepted_name, accepted_rank, early_interval, max_ma, min_ma, mid_ma
    ))
)
SELECT *, max(violations) OVER () = 0 AS load_allowed FROM checks
