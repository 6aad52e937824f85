SELECT dataset_type, floor(lat)::INT AS lat_cell, floor(lng)::INT AS lng_cell,
    count(*) AS occurrences, count(DISTINCT collection_no) AS collections
FROM clean_rows WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY ALL
