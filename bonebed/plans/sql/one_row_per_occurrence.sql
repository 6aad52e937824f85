SELECT occurrence_no, dataset_type, reid_no, collection_no, accepted_name, accepted_rank, early_interval, late_interval,
    max_ma, min_ma, lat, lng, cc, state, formation, geological_group, phylum, class, taxon_order, family, genus,
    count(*) OVER (PARTITION BY occurrence_no) AS candidates
FROM raw_rows
QUALIFY row_number() OVER (
    PARTITION BY occurrence_no
    ORDER BY dataset_type, reid_no DESC NULLS LAST, collection_no, accepted_name, accepted_rank, early_interval,
        late_interval, max_ma, min_ma, lat, lng, cc, state, formation, geological_group, phylum, class, taxon_order,
        family, genus
) = 1
