WITH large AS (SELECT *, count(*) OVER (PARTITION BY collection_no) AS members FROM site_genera QUALIFY members >= 5)
SELECT a.collection_no AS collection_a, b.collection_no AS collection_b, count(*) AS shared_genera,
    count(*) / (a.members + b.members - count(*)) AS jaccard
FROM large a JOIN large b USING (label) WHERE a.collection_no < b.collection_no
GROUP BY a.collection_no, b.collection_no, a.members, b.members HAVING jaccard >= 0.5
