WITH new_rows AS (
    SELECT *, (accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type) AS taxon,
        (lat, lng, cc, state, has_valid_coords) AS place, (early_interval, late_interval, period_group) AS age
    FROM loadable_rows ANTI JOIN stored_fact USING (occurrence_no)
), looked_up AS (
    SELECT *,
        (
            SELECT min(taxon_key) FROM stored_taxon
            WHERE (accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type)
                IS NOT DISTINCT FROM taxon
        ) AS old_taxon,
        (
            SELECT min(location_key) FROM stored_location
            WHERE (lat, lng, cc, state, has_valid_coords) IS NOT DISTINCT FROM place
        ) AS old_place,
        (
            SELECT min(time_key) FROM stored_time
            WHERE (early_interval, late_interval, period_group) IS NOT DISTINCT FROM age
        ) AS old_age,
        min(row_no) OVER (PARTITION BY taxon) AS taxon_first,
        min(row_no) OVER (PARTITION BY place) AS place_first,
        min(row_no) OVER (PARTITION BY age) AS age_first
    FROM new_rows
)
SELECT occurrence_no, collection_no,
    coalesce(old_taxon, (SELECT coalesce(max(taxon_key), 0) FROM stored_taxon)
        + dense_rank() OVER (PARTITION BY old_taxon ORDER BY taxon_first)) AS taxon_key,
    coalesce(old_place, (SELECT coalesce(max(location_key), 0) FROM stored_location)
        + dense_rank() OVER (PARTITION BY old_place ORDER BY place_first)) AS location_key,
    coalesce(old_age, (SELECT coalesce(max(time_key), 0) FROM stored_time)
        + dense_rank() OVER (PARTITION BY old_age ORDER BY age_first)) AS time_key,
    dataset_type, max_ma, min_ma, mid_ma
FROM looked_up
