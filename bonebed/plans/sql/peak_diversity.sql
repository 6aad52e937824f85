WITH periods AS (
    SELECT period_group,
        count(DISTINCT genus) FILTER (dataset_type = 'Dinosauria' AND genus <> 'Unknown') AS dino_genera,
        count(DISTINCT genus) FILTER (dataset_type = 'Plantae' AND genus <> 'Unknown') AS plant_genera
    FROM all_periods LEFT JOIN clean_rows USING (period_group) GROUP BY ALL
)
SELECT *, dino_genera + plant_genera AS combined_genera,
    rank() OVER (ORDER BY dino_genera + plant_genera DESC)::INT AS rank_no
FROM periods
