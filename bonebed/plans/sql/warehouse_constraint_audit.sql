WITH wide AS (
    SELECT 'stored_fact' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM stored_fact
    UNION ALL BY NAME SELECT 'stored_collection' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
        FROM stored_collection
    UNION ALL BY NAME SELECT 'stored_taxon' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM stored_taxon
    UNION ALL BY NAME SELECT 'stored_location' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
        FROM stored_location
    UNION ALL BY NAME SELECT 'stored_time' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM stored_time
), checks(table_name, rule_name, column_name, violations) AS (
    SELECT table_name, 'not_null', column_name, table_rows - present
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE present)
    WHERE column_name NOT IN ('lat', 'lng', 'cc')
    UNION ALL SELECT 'stored_fact', 'unique', 'occurrence_no', count(*) - count(DISTINCT occurrence_no) FROM stored_fact
    UNION ALL SELECT 'stored_collection', 'unique', 'collection_no', count(*) - count(DISTINCT collection_no)
        FROM stored_collection
    UNION ALL SELECT 'stored_taxon', 'unique', 'taxon_key', count(*) - count(DISTINCT taxon_key) FROM stored_taxon
    UNION ALL SELECT 'stored_location', 'unique', 'location_key', count(*) - count(DISTINCT location_key)
        FROM stored_location
    UNION ALL SELECT 'stored_time', 'unique', 'time_key', count(*) - count(DISTINCT time_key) FROM stored_time
    UNION ALL SELECT 'stored_fact', 'reference', 'collection_no', count(collection_no)
        FROM stored_fact ANTI JOIN stored_collection USING (collection_no)
    UNION ALL SELECT 'stored_fact', 'reference', 'taxon_key', count(taxon_key)
        FROM stored_fact ANTI JOIN stored_taxon USING (taxon_key)
    UNION ALL SELECT 'stored_fact', 'reference', 'location_key', count(location_key)
        FROM stored_fact ANTI JOIN stored_location USING (location_key)
    UNION ALL SELECT 'stored_fact', 'reference', 'time_key', count(time_key)
        FROM stored_fact ANTI JOIN stored_time USING (time_key)
    UNION ALL SELECT 'stored_fact', 'domain', 'dataset_type', count(*)
        FROM stored_fact WHERE dataset_type NOT IN ('Dinosauria', 'Plantae')
    UNION ALL SELECT 'stored_taxon', 'domain', 'dataset_type', count(*)
        FROM stored_taxon WHERE dataset_type NOT IN ('Dinosauria', 'Plantae')
    UNION ALL SELECT 'stored_time', 'domain', 'period_group', count(*)
        FROM stored_time WHERE period_group NOT IN ('Triassic', 'Jurassic', 'Cretaceous')
)
SELECT checks.*, table_rows FROM checks JOIN wide USING (table_name)
