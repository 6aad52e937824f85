SELECT slicer_no, period_group,
    count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences,
    count(DISTINCT genus) FILTER (dataset_type = 'Dinosauria' AND genus <> 'Unknown') AS dino_genera,
    count(DISTINCT genus) FILTER (dataset_type = 'Plantae' AND genus <> 'Unknown') AS plant_genera,
    dino_genera + plant_genera AS combined_genera,
    rank() OVER (PARTITION BY slicer_no ORDER BY combined_genera DESC)::INTEGER AS rank_no
FROM (SELECT slicer_no, period_group FROM slicers, all_periods)
LEFT JOIN selected_facts USING (slicer_no, period_group)
GROUP BY slicer_no, period_group
