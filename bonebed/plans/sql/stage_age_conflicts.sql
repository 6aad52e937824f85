WITH records AS (
    SELECT dataset, occurrence_no, revision_no, early_interval, late_interval, max_ma, min_ma,
        coalesce(nullif(late_interval, 'Unknown'), nullif(early_interval, 'Unknown')) AS last_stage
    FROM (
        SELECT * FROM revisions WHERE change_type = 'upsert'
        UNION ALL BY NAME SELECT 'dinos' AS dataset, * FROM dinos
        UNION ALL BY NAME SELECT 'plants' AS dataset, * FROM plants
    )
), usual AS (
    SELECT last_stage AS stage, max_ma, min_ma FROM records
    WHERE revision_no IS NULL AND early_interval = last_stage AND min_ma <= max_ma
    GROUP BY last_stage, max_ma, min_ma
    QUALIFY row_number() OVER (PARTITION BY last_stage ORDER BY count(*) DESC, max_ma DESC, min_ma) = 1
)
SELECT r.* EXCLUDE (last_stage), early.max_ma AS stage_max_ma, late.min_ma AS stage_min_ma,
    greatest(r.max_ma - early.max_ma, r.min_ma - early.max_ma, late.min_ma - r.max_ma, late.min_ma - r.min_ma)
    AS excess_ma
FROM records r LEFT JOIN usual early ON early.stage = early_interval LEFT JOIN usual late ON late.stage = last_stage
WHERE excess_ma > 0
