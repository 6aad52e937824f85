SELECT occurrence_no, collection_no, accepted_name, accepted_rank, early_interval,
    coalesce(late_interval, 'Unknown') AS late_interval, max_ma, min_ma, lat, lng, cc,
    coalesce(state, 'Unknown') AS state, coalesce(formation, 'Unknown') AS formation,
    coalesce(geological_group, 'Unknown') AS geological_group, coalesce(phylum, 'Unknown') AS phylum,
    coalesce(class, 'Unknown') AS class, coalesce(taxon_order, 'Unknown') AS taxon_order,
    coalesce(family, 'Unknown') AS family, coalesce(genus, 'Unknown') AS genus,
    (max_ma + min_ma) / 2 AS mid_ma,
    CASE WHEN max_ma >= 201.3 THEN 'Triassic' WHEN max_ma >= 145 THEN 'Jurassic' ELSE 'Cretaceous' END AS period_group,
    lat IS NOT NULL AND lng IS NOT NULL AS has_valid_coords, dataset_type
FROM raw_rows
WHERE cc IS NOT NULL AND (dataset_type = 'Plantae' OR (max_ma BETWEEN 66 AND 252 AND class IS DISTINCT FROM 'Aves'))
