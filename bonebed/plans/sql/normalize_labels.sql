SELECT dataset_type, occurrence_no, cc, phylum, class, taxon_order, family, genus,
    len([i FOR i IN range(1, 7) IF was[i] IS DISTINCT FROM [cc, phylum, class, taxon_order, family, genus][i]])::INT
        AS changed_columns
FROM normalized_rows
