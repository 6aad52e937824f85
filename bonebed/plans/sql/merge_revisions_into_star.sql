-- cleans: upserted_rows
WITH applied AS (
    SELECT occurrence_no FROM newest_revisions
    EXCEPT
    SELECT occurrence_no FROM screened_rows WHERE reason IS NOT NULL
)
SELECT occurrence_no, collection_no, f.dataset_type, accepted_name, cc, period_group, max_ma, min_ma, mid_ma,
    false AS revised
FROM stored_fact f
ANTI JOIN applied USING (occurrence_no)
LEFT JOIN stored_taxon USING (taxon_key)
LEFT JOIN stored_location USING (location_key)
LEFT JOIN stored_time USING (time_key)
UNION ALL
SELECT occurrence_no, collection_no, dataset_type, accepted_name, cc, period_group, max_ma, min_ma, mid_ma, true
FROM loadable_rows
