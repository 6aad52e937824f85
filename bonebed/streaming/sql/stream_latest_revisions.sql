SELECT dataset, occurrence_no, revision_no, modified_at::TIMESTAMP AS modified_at, change_type = 'delete' AS deleted,
    collection_no, accepted_name, accepted_rank, early_interval, late_interval, max_ma, min_ma, lat, lng, cc, state,
    formation, geological_group, phylum, class, taxon_order, family, genus
FROM revisions
QUALIFY row_number() OVER (PARTITION BY dataset, occurrence_no ORDER BY modified_at DESC, revision_no DESC) = 1
