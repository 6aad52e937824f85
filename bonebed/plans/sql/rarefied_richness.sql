WITH genera AS (
    SELECT dataset_type, bin_ma, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY dataset_type, bin_ma)::BIGINT AS occurrences
    FROM binned_rows WHERE genus <> 'Unknown' GROUP BY dataset_type, bin_ma, genus
)
SELECT dataset_type, bin_ma, occurrences, count(*) AS genera,
    sum(CASE WHEN occurrences >= 50
        THEN 1 - list_product([greatest(occurrences - n - i, 0) / (occurrences - i) FOR i IN range(50)]) END)
            AS expected_genera,
    exp(-sum(n / occurrences * ln(n / occurrences))) AS effective_genera
FROM genera GROUP BY dataset_type, bin_ma, occurrences
