-- Raw rows with tidy labels. "was" holds the labels as they came.
WITH oldest AS (
    SELECT label_column, spelling, arg_min(preferred, alias_no) AS preferred FROM label_aliases GROUP BY ALL
), spellings AS (
    SELECT DISTINCT label_column, label, trim(label, ' ') AS bare
    FROM raw_rows UNPIVOT (label FOR label_column IN (cc, phylum, class, taxon_order, family, genus))
), cased AS (
    SELECT label_column, label, CASE
        WHEN bare = '' THEN NULL
        WHEN label_column = 'cc' THEN upper(bare)
        WHEN upper(bare) LIKE 'NO\_%\_SPECIFIED' ESCAPE '\' THEN NULL
        ELSE upper(bare[1]) || lower(bare[2:])
    END AS spelling
    FROM spellings
), tidy AS (
    SELECT label_column, label, coalesce(preferred, spelling) AS result
    FROM cased LEFT JOIN oldest USING (label_column, spelling)
)
SELECT r.* REPLACE (
    (SELECT result FROM tidy WHERE label_column = 'cc' AND label = r.cc) AS cc,
    (SELECT result FROM tidy WHERE label_column = 'phylum' AND label = r.phylum) AS phylum,
    (SELECT result FROM tidy WHERE label_column = 'class' AND label = r.class) AS class,
    (SELECT result FROM tidy WHERE label_column = 'taxon_order' AND label = r.taxon_order) AS taxon_order,
    (SELECT result FROM tidy WHERE label_column = 'family' AND label = r.family) AS family,
    (SELECT result FROM tidy WHERE label_column = 'genus' AND label = r.genus) AS genus
), [r.cc, r.phylum, r.class, r.taxon_order, r.family, r.genus] AS was
FROM raw_rows r
