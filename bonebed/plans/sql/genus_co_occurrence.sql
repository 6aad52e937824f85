WITH counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS sites FROM site_genera)
SELECT d.genus AS dino_genus, p.genus AS plant_genus, count(*) AS shared_collections,
    d.sites AS dino_collections, p.sites AS plant_collections, count(*) / (d.sites + p.sites - count(*)) AS jaccard
FROM counted d JOIN counted p USING (collection_no)
WHERE d.dataset_type = 'Dinosauria' AND p.dataset_type = 'Plantae'
GROUP BY d.genus, p.genus, d.sites, p.sites HAVING count(*) >= 2
