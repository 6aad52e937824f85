SELECT dataset_type, period_group, (floor(least(lat, 89) / 10) * 10)::INT AS lat_band, count(*) AS occurrences,
    count(DISTINCT collection_no) AS collections, count(DISTINCT nullif(genus, 'Unknown')) AS genera
FROM clean_rows WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY ALL
