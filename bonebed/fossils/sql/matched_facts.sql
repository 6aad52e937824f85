SELECT occurrence_no, collection_no, accepted_name, accepted_rank, early_interval, late_interval, max_ma, min_ma,
    lat, lng, cc, state, formation, geological_group, phylum, class, taxon_order, family, genus, mid_ma,
    period_group, has_valid_coords, f.dataset_type
FROM stored_fact f
JOIN stored_collection USING (collection_no)
JOIN stored_taxon USING (taxon_key)
JOIN stored_location USING (location_key)
JOIN stored_time USING (time_key)
