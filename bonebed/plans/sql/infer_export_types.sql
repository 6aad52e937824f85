SELECT h.file_no, h.field AS column_name, h.field_no::INT AS column_position,
    count(cell) AS non_null_rows, count(c.record_no) - count(cell) AS null_rows,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'decimal'
        ELSE 'text'
    END AS inferred_type
FROM export_fields h LEFT JOIN export_cells c ON c.file_no = h.file_no AND c.column_name = h.field
WHERE h.record_no = 0 GROUP BY h.file_no, h.field, h.field_no
