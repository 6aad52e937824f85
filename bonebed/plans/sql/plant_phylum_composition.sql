WITH flora AS (SELECT * FROM clean_rows WHERE dataset_type = 'Plantae' AND phylum <> 'Unknown'),
leaders AS (
    SELECT phylum, row_number() OVER (ORDER BY count(*) DESC, phylum)::INT AS phylum_rank
    FROM flora GROUP BY phylum QUALIFY phylum_rank <= 5
)
SELECT period_group, phylum, phylum_rank,
    CASE WHEN sum(count(cc)) OVER (PARTITION BY period_group) > 0 THEN count(cc) END AS occurrences
FROM leaders CROSS JOIN all_periods LEFT JOIN flora USING (period_group, phylum)
GROUP BY period_group, phylum, phylum_rank
