WITH members AS (
    SELECT min((dataset_type, occurrence_no)) AS first_seen,
        accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type
    FROM clean_rows GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY first_seen, accepted_name, accepted_rank, phylum, class, taxon_order, family, genus, dataset_type
) AS taxon_key, * EXCLUDE (first_seen)
FROM members
