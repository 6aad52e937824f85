WITH sightings AS (
    SELECT dataset_type, genus, bin_ma, count(DISTINCT cc) AS countries FROM binned_rows WHERE genus <> 'Unknown'
    GROUP BY ALL
), fates AS (
    SELECT *, CASE WHEN countries = 1 THEN '1' WHEN countries <= 3 THEN '2-3' ELSE '4+' END AS range_class,
        EXISTS (FROM sightings l WHERE l.dataset_type = s.dataset_type AND l.genus = s.genus AND l.bin_ma < s.bin_ma)
            AS survives
    FROM sightings s WHERE bin_ma > 66
)
SELECT dataset_type, bin_ma, range_class, count(*) AS cases, count(*) FILTER (survives) AS survivors,
    survivors / cases * 100 AS survival_pct
FROM fates GROUP BY dataset_type, bin_ma, range_class
