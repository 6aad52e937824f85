WITH genera AS (
    SELECT dataset_type, genus, max(bin_ma) AS first_bin, min(bin_ma) AS last_bin, list(DISTINCT bin_ma) AS seen_in
    FROM binned_rows WHERE genus <> 'Unknown' GROUP BY ALL
)
SELECT dataset_type, b::INT AS bin_ma, count(*) FILTER (list_contains(seen_in, b)) AS sampled_genera,
    count(*) FILTER (b BETWEEN last_bin AND first_bin) AS standing_genera,
    count(*) FILTER (b = first_bin) AS first_appearances, count(*) FILTER (b = last_bin) AS last_appearances,
    count(*) FILTER (b = first_bin AND b = last_bin) AS single_bin_genera
FROM all_datasets CROSS JOIN range(66, 251, 5) all_bins(b) LEFT JOIN genera USING (dataset_type)
GROUP BY dataset_type, b
