SELECT * EXCLUDE (reason), row_number() OVER (ORDER BY dataset_type, occurrence_no) AS row_no
FROM screened_rows WHERE reason IS NULL
