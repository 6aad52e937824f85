SELECT dataset_type, occurrence_no, accepted_name, lng, lat FROM raw_rows WHERE cc IS NULL
