SELECT dataset_type, column_name, count(v) AS n, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT *, unnest(['max_ma', 'min_ma', 'lng', 'lat']) AS column_name FROM all_datasets)
LEFT JOIN (SELECT * FROM raw_rows UNPIVOT (v FOR column_name IN (max_ma, min_ma, lng, lat)))
    USING (dataset_type, column_name)
GROUP BY ALL
