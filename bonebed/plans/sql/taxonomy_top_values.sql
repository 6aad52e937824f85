SELECT dataset_type, column_name,
    row_number() OVER (PARTITION BY dataset_type, column_name ORDER BY count(*) DESC, label NULLS LAST)::INT AS rank_no,
    label, count(*) AS n
FROM raw_rows UNPIVOT INCLUDE NULLS (label FOR column_name IN (phylum, class, taxon_order, family, genus))
GROUP BY dataset_type, column_name, label QUALIFY rank_no <= 10
