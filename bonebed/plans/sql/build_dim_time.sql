WITH members AS (
    SELECT min((dataset_type, occurrence_no)) AS first_seen, early_interval, late_interval, period_group
    FROM clean_rows GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen, early_interval, late_interval, period_group) AS time_key,
    * EXCLUDE (first_seen)
FROM members
