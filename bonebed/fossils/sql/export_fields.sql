-- Each record's fields. A comma separates fields when an even number of quotes comes before it.
WITH pieces AS (
    SELECT file_no, record_no, dataset, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, string_split(csv_text, ',') AS parts FROM export_records)
), quoting AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY file_no, record_no ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 0 AS starts_field
    FROM pieces
), numbered AS (
    SELECT *, count(*) FILTER (starts_field) OVER (PARTITION BY file_no, record_no ORDER BY piece_no) AS field_no
    FROM quoting
), written AS (
    SELECT file_no, record_no, dataset, field_no, string_agg(piece, ',' ORDER BY piece_no) AS field
    FROM numbered GROUP BY ALL
)
SELECT file_no, record_no, dataset, field_no, count(*) OVER (PARTITION BY file_no, record_no) AS width,
    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS field
FROM written
