SELECT lng, lat, dataset_type FROM clean_rows WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
