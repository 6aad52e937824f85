SELECT unnest(['Dinosauria', 'Plantae']) AS dataset_type
