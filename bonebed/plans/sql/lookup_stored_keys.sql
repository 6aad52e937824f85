SELECT dataset_type, occurrence_no,
    (
        SELECT min(taxon_key) FROM stored_taxon d
        WHERE (d.accepted_name, d.accepted_rank, d.phylum, d.class, d.taxon_order, d.family, d.genus, d.dataset_type)
            IS NOT DISTINCT FROM
            (c.accepted_name, c.accepted_rank, c.phylum, c.class, c.taxon_order, c.family, c.genus, c.dataset_type)
    ) AS taxon_key,
    (
        SELECT min(location_key) FROM stored_location d
        WHERE (d.lat, d.lng, d.cc, d.state, d.has_valid_coords)
            IS NOT DISTINCT FROM (c.lat, c.lng, c.cc, c.state, c.has_valid_coords)
    ) AS location_key,
    (
        SELECT min(time_key) FROM stored_time d
        WHERE (d.early_interval, d.late_interval, d.period_group)
            IS NOT DISTINCT FROM (c.early_interval, c.late_interval, c.period_group)
    ) AS time_key
FROM clean_rows c
