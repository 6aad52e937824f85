WITH counts AS (
    SELECT count_if(length(accepted_name) > 255) AS accepted_name,
        count_if(length(accepted_rank) > 50) AS accepted_rank,
        count_if(length(cc) > 10) AS cc,
        count_if(length(COLUMNS(['state', 'formation', 'geological_group'])) > 150),
        count_if(length(COLUMNS(
            ['early_interval', 'late_interval', 'phylum', 'class', 'taxon_order', 'family', 'genus']
        )) > 100),
        count_if(abs(COLUMNS(['lat', 'lng'])) >= 999.9999995),
        count_if(abs(COLUMNS(['max_ma', 'min_ma', 'mid_ma'])) >= 99999.995),
        count_if(COLUMNS(['occurrence_no', 'collection_no']) NOT BETWEEN -2147483648 AND 2147483647)
    FROM clean_rows
)
SELECT column_name, if(regexp_full_match(column_name, 'lat|lng|.*_ma|.*_no'), 'overflow', 'length') AS rule_name,
    coalesce(n, 0)::BIGINT AS violations
FROM counts UNPIVOT INCLUDE NULLS (n FOR column_name IN (COLUMNS(*)))
