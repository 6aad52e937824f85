SELECT field AS column_name,
    count(*) FILTER (dataset = 'dinos') AS dino_files, count(*) FILTER (dataset = 'plants') AS plant_files,
    CASE WHEN plant_files = 0 THEN 'dinos_only' WHEN dino_files = 0 THEN 'plants_only' ELSE 'both' END AS presence,
    count(*) = (SELECT count(DISTINCT file_no) FROM export_records) AS in_every_file
FROM export_fields WHERE record_no = 0 GROUP BY field
