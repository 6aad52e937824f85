SELECT * EXCLUDE (dataset_type) FROM ingested_rows
