WITH firsts AS (
    SELECT *,
        min(row_no) OVER (
            PARTITION BY accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type
        ) AS taxon_first,
        min(row_no) OVER (PARTITION BY lat, lng, cc, state, has_valid_coords) AS location_first,
        min(row_no) OVER (PARTITION BY early_interval, late_interval, period_group) AS time_first
    FROM loadable_rows
    WHERE greatest(abs(max_ma), abs(min_ma), abs(mid_ma)) < 99999.995 AND greatest(abs(lat), abs(lng), 0) < 999.9999995
        AND length(accepted_name) <= 255 AND length(accepted_rank) <= 50 AND length(cc) <= 10
        AND list_max([length(v) FOR v IN [state, formation, geological_group]]) <= 150
        AND list_max([length(v) FOR v IN [early_interval, late_interval]]) <= 100
        AND list_max([length(v) FOR v IN [phylum, class, taxon_order, family, genus]]) <= 100
)
SELECT occurrence_no, collection_no, dense_rank() OVER (ORDER BY taxon_first) AS taxon_key,
    dense_rank() OVER (ORDER BY location_first) AS location_key, dense_rank() OVER (ORDER BY time_first) AS time_key,
    dataset_type, max_ma::VARCHAR::DECIMAL(7, 2) AS max_ma, min_ma::VARCHAR::DECIMAL(7, 2) AS min_ma,
    mid_ma::VARCHAR::DECIMAL(7, 2) AS mid_ma, lat::VARCHAR::DECIMAL(9, 6) AS lat, lng::VARCHAR::DECIMAL(9, 6) AS lng
FROM firsts
