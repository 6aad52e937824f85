SELECT dataset_type, period_group, cc, count(*) AS occurrences,
    count(*) FILTER (lat IS NULL OR lng IS NULL) AS missing_rows,
    count(*) FILTER (lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180) AS mappable_rows,
    occurrences - missing_rows - mappable_rows AS out_of_range_rows,
    (occurrences - missing_rows) / occurrences * 100 AS coord_pct
FROM clean_rows GROUP BY dataset_type, period_group, cc
