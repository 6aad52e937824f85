SELECT dataset_type, bin_ma, count(DISTINCT occurrence_no) AS occurrences,
    count(DISTINCT nullif(genus, 'Unknown')) AS genera
FROM binned_rows GROUP BY ALL
