WITH taxa AS (
    SELECT taxon_key, coalesce(genus, 'Unknown') AS genus, min(taxon_key) OVER (
        PARTITION BY accepted_name, accepted_rank, dataset_type,
            [coalesce(label, 'Unknown') FOR label IN [phylum, class, taxon_order, family, genus]]
    ) AS merged_key
    FROM stored_taxon
    WHERE accepted_name IS NOT NULL AND accepted_rank IS NOT NULL AND dataset_type IN ('Dinosauria', 'Plantae')
), places AS (
    SELECT location_key, coalesce(state, 'Unknown') AS state, lat IS NOT NULL AND lng IS NOT NULL AS has_valid_coords,
        min(location_key) OVER (PARTITION BY lat, lng, cc, coalesce(state, 'Unknown')) AS merged_key
    FROM stored_location
), times AS (
    SELECT time_key, coalesce(late_interval, 'Unknown') AS late_interval,
        min(time_key) OVER (PARTITION BY early_interval, coalesce(late_interval, 'Unknown'), period_group) AS merged_key
    FROM stored_time
    WHERE early_interval IS NOT NULL AND period_group IN ('Triassic', 'Jurassic', 'Cretaceous')
), facts AS (
    SELECT DISTINCT occurrence_no, collection_no, taxa.merged_key AS taxon_key, places.merged_key AS location_key,
        times.merged_key AS time_key, dataset_type, max_ma, min_ma, mid_ma, genus, state, has_valid_coords,
        late_interval, coalesce(formation, 'Unknown') AS formation
    FROM stored_fact
    JOIN stored_collection USING (collection_no)
    JOIN taxa USING (taxon_key)
    JOIN places USING (location_key)
    JOIN times USING (time_key)
    WHERE dataset_type IN ('Dinosauria', 'Plantae') AND occurrence_no + max_ma + min_ma + mid_ma IS NOT NULL
)
SELECT * FROM facts QUALIFY count(*) OVER (PARTITION BY occurrence_no) = 1
