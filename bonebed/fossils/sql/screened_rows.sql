WITH gaps AS (
    SELECT DISTINCT *, CASE
        WHEN occurrence_no IS NULL THEN 'null_occurrence_no'
        WHEN collection_no IS NULL THEN 'null_collection_no'
        WHEN accepted_name IS NULL THEN 'null_accepted_name'
        WHEN accepted_rank IS NULL THEN 'null_accepted_rank'
        WHEN early_interval IS NULL THEN 'null_early_interval'
        WHEN max_ma IS NULL THEN 'null_max_ma'
        WHEN min_ma IS NULL THEN 'null_min_ma'
    END AS gap
    FROM clean_rows
)
SELECT * EXCLUDE (gap),
    coalesce(gap, CASE WHEN count(*) OVER (PARTITION BY occurrence_no, gap) > 1 THEN 'repeated_id' END) AS reason
FROM gaps
