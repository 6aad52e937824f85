WITH readable AS (
    SELECT file_no, record_no FROM export_cells
    WHERE CASE
        WHEN column_name IN ('occurrence_no', 'collection_no')
            THEN cell IS NULL OR (regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
        WHEN column_name IN ('max_ma', 'min_ma', 'lat', 'lng')
            THEN cell IS NULL
                OR (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(cell AS DOUBLE)))
        ELSE column_name IN ('accepted_name', 'accepted_rank', 'early_interval', 'late_interval', 'cc', 'state',
            'formation', 'geological_group', 'phylum', 'class', 'order', 'family', 'genus')
    END
    GROUP BY ALL HAVING count(*) = 19
)
SELECT file_no, record_no, dataset,
    try_cast(cells['occurrence_no'] AS BIGINT) AS occurrence_no,
    try_cast(cells['collection_no'] AS BIGINT) AS collection_no,
    cells['accepted_name'] AS accepted_name, cells['accepted_rank'] AS accepted_rank,
    cells['early_interval'] AS early_interval, cells['late_interval'] AS late_interval,
    try_cast(cells['max_ma'] AS DOUBLE) AS max_ma, try_cast(cells['min_ma'] AS DOUBLE) AS min_ma,
    try_cast(cells['lat'] AS DOUBLE) AS lat, try_cast(cells['lng'] AS DOUBLE) AS lng,
    cells['cc'] AS cc, cells['state'] AS state, cells['formation'] AS formation,
    cells['geological_group'] AS geological_group, cells['phylum'] AS phylum, cells['class'] AS class,
    cells['order'] AS taxon_order, cells['family'] AS family, cells['genus'] AS genus,
    CASE dataset WHEN 'dinos' THEN 'Dinosauria' ELSE 'Plantae' END AS dataset_type
FROM export_rows JOIN readable USING (file_no, record_no)
