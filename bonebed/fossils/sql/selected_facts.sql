SELECT slicer_no, matched_facts.* FROM slicers JOIN matched_facts
    ON (coalesce(len(periods), 0) = 0 OR list_contains(periods, period_group))
    AND (coalesce(len(datasets), 0) = 0 OR list_contains(datasets, dataset_type))
    AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, cc))
WHERE dataset_type IN ('Dinosauria', 'Plantae')
