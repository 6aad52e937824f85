WITH RECURSIVE links AS (
    SELECT dataset_type, identified_name, accepted_name FROM raw_rows
    WHERE difference IS NOT NULL AND identified_name <> accepted_name
    GROUP BY dataset_type, identified_name, accepted_name
    QUALIFY row_number() OVER (PARTITION BY dataset_type, identified_name ORDER BY count(*) DESC, accepted_name) = 1
), walks AS (
    SELECT dataset_type, identified_name, accepted_name AS reached, [identified_name] AS passed FROM links
    UNION ALL
    SELECT w.dataset_type, w.identified_name, l.accepted_name, list_append(passed, reached)
    FROM walks w JOIN links l ON l.dataset_type = w.dataset_type AND l.identified_name = w.reached
    WHERE NOT list_contains(passed, reached)
), longest AS (
    SELECT *, list_contains(passed, reached) AS circular FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY dataset_type, identified_name)
)
SELECT dataset_type, identified_name, if(circular, NULL, reached) AS final_name,
    if(circular, NULL, len(passed)) AS hops, circular
FROM longest
