SELECT DISTINCT collection_no, dataset_type, genus, dataset_type || ':' || genus AS label
FROM clean_rows WHERE collection_no IS NOT NULL AND genus <> 'Unknown'
