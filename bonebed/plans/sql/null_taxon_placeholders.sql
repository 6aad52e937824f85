WITH marked AS (
    SELECT *, [coalesce(v LIKE 'NO\_%\_SPECIFIED' ESCAPE '\', false) FOR v IN [
        CASE WHEN dataset_type = 'Plantae' THEN phylum END, CASE WHEN dataset_type = 'Plantae' THEN class END,
        taxon_order, family
    ]] AS hit
    FROM raw_rows
)
SELECT dataset_type, occurrence_no, if(hit[1], NULL, phylum) AS phylum, if(hit[2], NULL, class) AS class,
    if(hit[3], NULL, taxon_order) AS taxon_order, if(hit[4], NULL, family) AS family, genus,
    list_sum(hit::INT[])::INT AS replaced_values
FROM marked
