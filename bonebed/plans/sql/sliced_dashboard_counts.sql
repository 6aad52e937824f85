SELECT slicer_no, count(occurrence_no) AS occurrences,
    count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences,
    count(DISTINCT cc) AS n_countries, count(DISTINCT collection_no) AS collections,
    count(*) FILTER (has_valid_coords) / nullif(occurrences, 0) * 100 AS coord_pct
FROM slicers LEFT JOIN matched_facts
    ON (coalesce(len(periods), 0) = 0 OR list_contains(periods, period_group))
    AND (coalesce(len(datasets), 0) = 0 OR list_contains(datasets, dataset_type))
    AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, cc))
GROUP BY slicer_no
