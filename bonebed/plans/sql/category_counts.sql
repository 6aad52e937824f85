SELECT dataset_type, column_name, label, count(*) AS n,
    row_number() OVER (PARTITION BY dataset_type, column_name ORDER BY count(*) DESC, label) AS rank_no
FROM raw_rows UNPIVOT (label FOR column_name IN (class, phylum, early_interval, cc, formation))
GROUP BY dataset_type, column_name, label
