SELECT collection_no, formation, geological_group FROM clean_rows WHERE collection_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY collection_no ORDER BY dataset_type, occurrence_no, formation, geological_group
) = 1
