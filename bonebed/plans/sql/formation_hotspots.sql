WITH genera AS (
    SELECT period_group, formation, dataset_type = 'Dinosauria' AS dino, genus, count(*) AS n
    FROM clean_rows WHERE formation <> 'Unknown' AND genus <> 'Unknown' GROUP BY ALL
)
SELECT period_group,
    row_number() OVER (PARTITION BY period_group ORDER BY count(*) DESC, formation)::INT AS rank_no, formation,
    count(*) FILTER (dino) AS dino_genera, count(*) FILTER (NOT dino) AS plant_genera, sum(n)::BIGINT AS occurrences,
    first(genus ORDER BY n DESC, genus) FILTER (dino) AS top_dino_genus,
    first(genus ORDER BY n DESC, genus) FILTER (NOT dino) AS top_plant_genus
FROM genera GROUP BY period_group, formation HAVING count(DISTINCT dino) = 2 QUALIFY rank_no <= 10
