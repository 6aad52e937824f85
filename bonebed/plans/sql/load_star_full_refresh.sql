WITH firsts AS (
    SELECT *,
        min(row_no) OVER (
            PARTITION BY accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type
        ) AS taxon_first,
        min(row_no) OVER (PARTITION BY lat, lng, cc, state, has_valid_coords) AS location_first,
        min(row_no) OVER (PARTITION BY early_interval, late_interval, period_group) AS time_first
    FROM loadable_rows
)
SELECT occurrence_no, collection_no, dense_rank() OVER (ORDER BY taxon_first) AS taxon_key,
    dense_rank() OVER (ORDER BY location_first) AS location_key, dense_rank() OVER (ORDER BY time_first) AS time_key,
    dataset_type, max_ma, min_ma, mid_ma
FROM firsts
