WITH spans AS (
    SELECT place_kind, place, dataset_type, min_ma, max_ma, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY place_kind, place, dataset_type)::BIGINT AS side_rows
    FROM placed_rows WHERE min_ma <= max_ma GROUP BY place_kind, place, dataset_type, min_ma, max_ma
)
SELECT place_kind, place, d.side_rows AS dino_occurrences, p.side_rows AS plant_occurrences,
    sum(if(d.min_ma <= p.max_ma AND p.min_ma <= d.max_ma, d.n * p.n, 0))::BIGINT AS overlapping_pairs
FROM spans d JOIN spans p USING (place_kind, place)
WHERE d.dataset_type = 'Dinosauria' AND p.dataset_type = 'Plantae' GROUP BY ALL
