SELECT dataset_type, period_group, period_no, count(DISTINCT nullif(genus, 'Unknown')) AS genera
FROM all_datasets CROSS JOIN all_periods LEFT JOIN clean_rows USING (dataset_type, period_group) GROUP BY ALL
