WITH nodes AS (
    SELECT dataset_type, depth::INT AS depth, [phylum, class, taxon_order, family, genus][1:depth] AS path,
        count(*) AS occurrences, count(DISTINCT collection_no) AS collections
    FROM clean_rows, range(6) depths(depth) GROUP BY ALL
)
SELECT n.dataset_type, n.depth, n.path[1] AS phylum, n.path[2] AS class, n.path[3] AS taxon_order, n.path[4] AS family,
    n.path[5] AS genus, n.occurrences, n.collections, n.occurrences / p.occurrences * 100 AS parent_pct
FROM nodes n LEFT JOIN nodes p ON p.dataset_type = n.dataset_type AND p.depth = n.depth - 1
    AND p.path = array_pop_back(n.path)
