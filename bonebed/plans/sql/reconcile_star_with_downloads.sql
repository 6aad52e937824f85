WITH fresh AS (
    SELECT * EXCLUDE (row_no) REPLACE (
        first(formation) OVER site AS formation, first(geological_group) OVER site AS geological_group)
    FROM loadable_rows WINDOW site AS (PARTITION BY collection_no ORDER BY row_no)
), kept AS (
    SELECT * EXCLUDE (taxon_key, location_key, time_key, t.dataset_type) FROM stored_fact
    LEFT JOIN stored_collection USING (collection_no)
    LEFT JOIN stored_taxon t USING (taxon_key)
    LEFT JOIN stored_location USING (location_key)
    LEFT JOIN stored_time USING (time_key)
), cells AS (
    FROM (
        SELECT occurrence_no, COLUMNS(* EXCLUDE (occurrence_no))::VARCHAR
        FROM (SELECT * REPLACE (lat + 0 AS lat, lng + 0 AS lng) FROM (FROM fresh UNION ALL BY NAME FROM kept))
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (occurrence_no))))
), differences AS (
    SELECT occurrence_no, string_agg(column_name, ',' ORDER BY column_name) AS differing
    FROM (SELECT occurrence_no, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1)
    GROUP BY occurrence_no
)
SELECT occurrence_no,
    CASE
        WHEN copies IS NULL THEN 'new'
        WHEN is_fresh THEN if(differing IS NULL, 'same', 'changed')
        WHEN occurrence_no IN (SELECT occurrence_no FROM raw_rows) THEN 'rejected'
        ELSE 'gone'
    END AS status,
    coalesce(copies, 0) AS stored_rows, if(is_fresh, differing, NULL) AS changed_columns
FROM (SELECT occurrence_no, count(*) AS copies FROM kept GROUP BY ALL)
FULL JOIN (SELECT occurrence_no, true AS is_fresh FROM fresh) USING (occurrence_no)
LEFT JOIN differences USING (occurrence_no)
