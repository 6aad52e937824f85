WITH every_period AS (
    SELECT * FROM all_datasets CROSS JOIN all_periods LEFT JOIN clean_rows USING (dataset_type, period_group)
), flora AS (SELECT * FROM clean_rows WHERE dataset_type = 'Plantae' AND phylum <> 'Unknown')
SELECT 'period' AS chart, dataset_type, period_group AS label, count(cc) AS n FROM every_period GROUP BY ALL
UNION ALL
SELECT 'genera', dataset_type, period_group, count(DISTINCT nullif(genus, 'Unknown')) FROM every_period GROUP BY ALL
UNION ALL
SELECT 'timeline', dataset_type, bin_ma::VARCHAR, count(*) FROM binned_rows GROUP BY ALL
UNION ALL
SELECT 'country', dataset_type, cc, count(*) FROM clean_rows GROUP BY dataset_type, cc
QUALIFY row_number() OVER (PARTITION BY dataset_type ORDER BY count(*) DESC, cc) <= 15
UNION ALL
SELECT 'phylum', dataset_type, period_group || '/' || phylum, count(*) FROM flora
WHERE phylum IN (SELECT phylum FROM flora GROUP BY phylum ORDER BY count(*) DESC, phylum LIMIT 5) GROUP BY ALL
