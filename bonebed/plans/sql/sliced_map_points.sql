SELECT slicer_no, dataset_type, lat, lng, count(*) AS occurrences, count(DISTINCT collection_no) AS collections
FROM selected_facts
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
GROUP BY ALL
