WITH numbered(table_name, n) AS (
    SELECT unnest(['dim_taxon', 'dim_location', 'dim_time']), unnest([
        count(DISTINCT (accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type)),
        count(DISTINCT (lat, lng, cc, state, has_valid_coords)),
        count(DISTINCT (early_interval, late_interval, period_group))
    ])
    FROM loadable_rows
), described(table_name, n, min_key, max_key) AS (
    SELECT table_name, n, if(n > 0, 1, NULL), nullif(n, 0) FROM numbered
    UNION ALL
    SELECT 'dim_collection', count(DISTINCT collection_no), min(collection_no), max(collection_no) FROM loadable_rows
    UNION ALL
    SELECT 'fact_occurrence', count(*), min(occurrence_no), max(occurrence_no) FROM loadable_rows
)
SELECT table_name, n AS n_rows, n AS distinct_keys, min_key, max_key FROM described
