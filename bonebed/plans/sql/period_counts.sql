SELECT dataset_type, period_group, period_no, count(cc) AS occurrences
FROM all_datasets CROSS JOIN all_periods LEFT JOIN clean_rows USING (dataset_type, period_group) GROUP BY ALL
