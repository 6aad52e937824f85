WITH latest AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY dataset, occurrence_no ORDER BY modified_at DESC, revision_no DESC) = 1
), downloaded AS (
    SELECT 'dinos' AS dataset, * FROM dinos UNION ALL SELECT 'plants', * FROM plants
)
SELECT dataset, occurrence_no, collection_no, accepted_name, accepted_rank, early_interval, late_interval,
    max_ma, min_ma, lat, lng, cc, state, formation, geological_group, phylum, class, taxon_order, family, genus,
    revision_no
FROM (
    SELECT * FROM downloaded ANTI JOIN latest USING (dataset, occurrence_no)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE change_type = 'upsert'
)
