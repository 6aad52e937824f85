WITH spans AS (
    SELECT dataset_type, genus, min_ma, max_ma, count(*) AS n
    FROM clean_rows WHERE genus <> 'Unknown' AND min_ma <= max_ma GROUP BY ALL
), gaps AS (
    -- A gap follows a span's end when all spans that reach further begin beyond it.
    SELECT dataset_type, genus, a.max_ma, min(b.min_ma) - a.max_ma AS width
    FROM spans a JOIN spans b USING (dataset_type, genus) WHERE b.max_ma > a.max_ma
    GROUP BY dataset_type, genus, a.max_ma HAVING width > 0
), ranges AS (
    SELECT dataset_type, genus, sum(n)::BIGINT AS occurrences, max(max_ma) AS oldest_ma, min(min_ma) AS youngest_ma
    FROM spans GROUP BY ALL
)
SELECT ranges.*, count(width) + 1 AS stretches, oldest_ma - youngest_ma - coalesce(sum(width), 0) AS covered_ma,
    coalesce(max(width), 0) AS longest_gap_ma
FROM ranges LEFT JOIN gaps USING (dataset_type, genus) GROUP BY dataset_type, genus, occurrences, oldest_ma, youngest_ma
