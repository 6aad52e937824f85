SELECT dataset_type,
    row_number() OVER (
        PARTITION BY dataset_type
        ORDER BY occurrence_no, collection_no, accepted_name, early_interval, max_ma, min_ma, cc
    )::INT AS row_no,
    occurrence_no, collection_no, accepted_name, early_interval, max_ma, min_ma, cc
FROM raw_rows QUALIFY row_no <= 5
