SELECT *, 'bonebed' AS database_name FROM (
    SELECT 'dim_collection' AS table_name, count(*) AS n_rows FROM stored_collection
    UNION ALL SELECT 'dim_taxon', count(*) FROM stored_taxon
    UNION ALL SELECT 'dim_location', count(*) FROM stored_location
    UNION ALL SELECT 'dim_time', count(*) FROM stored_time
    UNION ALL SELECT 'fact_occurrence', count(*) FROM stored_fact
)
