WITH sites AS (SELECT count(DISTINCT collection_no) AS n FROM site_genera),
shares AS (SELECT collection_no, label, count(*) OVER (PARTITION BY label) / n AS share FROM site_genera, sites),
twos AS (
    SELECT collection_no, a.label AS genus_a, b.label AS genus_b, '' AS genus_c, a.share * b.share AS chance
    FROM shares a JOIN shares b USING (collection_no) WHERE a.label < b.label
), threes AS (
    SELECT collection_no, genus_a, genus_b, label, chance * share
    FROM twos JOIN shares USING (collection_no) WHERE genus_b < label
)
SELECT genus_a, genus_b, genus_c, count(*) AS collections, count(*) / n / chance AS lift
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes), sites
GROUP BY genus_a, genus_b, genus_c, n, chance HAVING count(*) >= 5 AND count(*) * 1000 >= n
