WITH bins AS (
    SELECT dataset_type, bin_ma::INT AS bin_ma, count(DISTINCT nullif(genus, 'Unknown')) AS genera
    FROM all_datasets CROSS JOIN range(66, 251, 5) all_bins(bin_ma) LEFT JOIN binned_rows USING (dataset_type, bin_ma)
    GROUP BY ALL
)
SELECT b.*, b.genera - older.genera AS genera_change, genera_change / nullif(older.genera, 0) * 100 AS change_pct
FROM bins b LEFT JOIN bins older ON older.dataset_type = b.dataset_type AND older.bin_ma = b.bin_ma + 5
