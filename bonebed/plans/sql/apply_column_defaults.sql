WITH names AS (
    SELECT ['late_interval', 'state', 'formation', 'geological_group', 'phylum', 'class', 'order', 'family', 'genus']
        AS wanted
), filled AS (
    SELECT file_no, record_no,
        [CASE WHEN map_contains(cells, c) THEN cells[c] ELSE 'Unknown' END FOR c IN wanted] AS v,
        len([c FOR c IN wanted IF NOT map_contains(cells, c)]) AS omitted
    FROM export_rows, names
)
SELECT file_no, record_no, v[1] AS late_interval, v[2] AS state, v[3] AS formation, v[4] AS geological_group,
    v[5] AS phylum, v[6] AS class, v[7] AS taxon_order, v[8] AS family, v[9] AS genus,
    omitted::INT AS defaulted_columns, (9 - list_count(v))::INT AS null_columns
FROM filled
