-- The fields of the data records that are as wide as their header, with their column names.
SELECT r.file_no, r.record_no, r.dataset, h.field AS column_name,
    CASE WHEN r.field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
        THEN r.field END AS cell
FROM export_fields r JOIN export_fields h USING (file_no, field_no, width)
WHERE h.record_no = 0 AND r.record_no <> 0
