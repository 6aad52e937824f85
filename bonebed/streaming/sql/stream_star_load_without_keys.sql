-- cleans: upserted_rows
-- The values of the keys depend on the order of arrival, so only the other columns can be stated.
SELECT occurrence_no, collection_no, dataset_type, max_ma, min_ma, mid_ma, accepted_name, accepted_rank, phylum, class,
    taxon_order, family, genus, lat, lng, cc, state, has_valid_coords, early_interval, late_interval, period_group
FROM loadable_rows
