WITH ranges AS (
    SELECT dataset_type, if(min(max_ma) = max(max_ma), 0.5, 0) AS margin,
        min(max_ma) - margin AS lo, max(max_ma) + margin AS hi
    FROM raw_rows WHERE max_ma IS NOT NULL GROUP BY dataset_type
), bins AS (
    SELECT dataset_type, i::INT AS bin_no, lo + i * ((hi - lo) / 50) AS lower_ma,
        if(i = 49, hi, lo + (i + 1) * ((hi - lo) / 50)) AS upper_ma
    FROM ranges, range(50) steps(i)
)
SELECT dataset_type, bin_no, lower_ma, upper_ma,
    count(*) FILTER (max_ma >= lower_ma AND (max_ma < upper_ma OR bin_no = 49)) AS n
FROM bins JOIN raw_rows USING (dataset_type) GROUP BY dataset_type, bin_no, lower_ma, upper_ma
