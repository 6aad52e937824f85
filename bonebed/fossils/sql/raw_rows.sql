SELECT 'Dinosauria' AS dataset_type, * FROM dinos
UNION ALL
SELECT 'Plantae', * FROM plants
