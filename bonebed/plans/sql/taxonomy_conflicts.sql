WITH filings AS (
    SELECT dataset_type, unnest(['class', 'taxon_order', 'family', 'genus']) AS column_name,
        unnest([class, taxon_order, family, genus]) AS label, unnest([phylum, class, taxon_order, family]) AS parent
    FROM raw_rows
), votes AS (
    SELECT *, count(*) AS n FROM filings
    WHERE label <> 'Unknown' AND label NOT LIKE 'NO\_%\_SPECIFIED' ESCAPE '\'
        AND parent <> 'Unknown' AND parent NOT LIKE 'NO\_%\_SPECIFIED' ESCAPE '\'
    GROUP BY ALL
)
SELECT dataset_type, column_name, label, count(*) AS parents, first(parent ORDER BY n DESC, parent) AS usual_parent,
    (sum(n) - max(n))::BIGINT AS dissenting_rows
FROM votes GROUP BY ALL HAVING count(*) > 1
