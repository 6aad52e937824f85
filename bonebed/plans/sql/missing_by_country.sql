WITH countries AS (
    SELECT dataset_type, column_name, cc, count(*) - count(label) AS missing_rows, count(*) AS country_rows
    FROM raw_rows UNPIVOT INCLUDE NULLS (label FOR column_name IN (state, formation, geological_group, member))
    WHERE cc IS NOT NULL GROUP BY ALL
)
SELECT dataset_type, column_name, cc, row_number() OVER (w ORDER BY missing_rows DESC, cc)::INT AS rank_no,
    missing_rows, country_rows, missing_rows / sum(missing_rows) OVER w * 100 AS missing_share_pct,
    country_rows / sum(country_rows) OVER w * 100 AS overall_share_pct,
    missing_rows / country_rows * 100 AS missing_rate_pct
FROM countries WINDOW w AS (PARTITION BY dataset_type, column_name) QUALIFY rank_no <= 10 AND missing_rows > 0
