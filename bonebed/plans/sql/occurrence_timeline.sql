SELECT dataset_type, bin_ma, count(*) AS occurrences FROM binned_rows GROUP BY ALL
