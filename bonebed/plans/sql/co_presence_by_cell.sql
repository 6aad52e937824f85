SELECT (floor(lat / 5) * 5)::INT AS lat_cell, (floor(lng / 5) * 5)::INT AS lng_cell, bin_ma,
    count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences,
    count(DISTINCT genus) FILTER (dataset_type = 'Dinosauria' AND genus <> 'Unknown') AS dino_genera,
    count(DISTINCT genus) FILTER (dataset_type = 'Plantae' AND genus <> 'Unknown') AS plant_genera
FROM binned_rows WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
GROUP BY ALL HAVING count(DISTINCT dataset_type) = 2
