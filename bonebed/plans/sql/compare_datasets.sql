WITH labelled AS (
    SELECT dataset_type, unnest(['cc', 'state', 'early_interval', 'formation', 'class']) AS compared_by,
        unnest([cc, cc || '/' || state, coalesce(early_interval, 'Unknown'), formation, class]) AS label
    FROM clean_rows
)
SELECT compared_by, label, count(*) FILTER (dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (dataset_type = 'Plantae') AS plant_occurrences, dino_occurrences / count(*) * 100 AS dino_pct
FROM labelled GROUP BY compared_by, label
