WITH sliced AS (
    SELECT p, d, c, f.*, count(*) OVER (PARTITION BY p, d, c, early_interval) AS interval_rows,
        count(*) OVER (PARTITION BY p, d, c, cc) AS country_rows
    FROM matched_facts f, unnest([coalesce(period_group, '(blank)'), '(all)']) periods(p),
        unnest([coalesce(dataset_type, '(blank)'), '(all)']) datasets(d),
        unnest([coalesce(cc, '(blank)'), '(all)']) places(c)
)
SELECT p AS period_group, d AS dataset_type, c AS cc, count(*) AS occurrences,
    count(*) FILTER (s.dataset_type = 'Dinosauria') AS dino_occurrences,
    count(*) FILTER (s.dataset_type = 'Plantae') AS plant_occurrences,
    count(DISTINCT s.cc) AS countries, count(*) FILTER (has_valid_coords) / count(*) * 100 AS coord_pct,
    first(early_interval ORDER BY interval_rows DESC, early_interval) FILTER (early_interval IS NOT NULL)
        AS top_interval,
    first(s.cc ORDER BY country_rows DESC, s.cc) FILTER (s.cc IS NOT NULL) AS top_country
FROM sliced s GROUP BY p, d, c
