SELECT *, CASE dataset WHEN 'dinos' THEN 'Dinosauria' ELSE 'Plantae' END AS dataset_type
FROM newest_revisions WHERE change_type = 'upsert'
