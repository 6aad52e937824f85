WITH ranges AS (
    SELECT DISTINCT dataset_type, period_group, cc, accepted_name,
        count(DISTINCT cc) OVER (PARTITION BY dataset_type, period_group, accepted_name) AS homes,
        count(DISTINCT accepted_name) OVER (PARTITION BY dataset_type, period_group) AS world
    FROM clean_rows WHERE accepted_rank = 'species' AND accepted_name IS NOT NULL
)
SELECT dataset_type, period_group, cc, count(*) AS species, count(*) FILTER (homes = 1) AS endemic_species,
    endemic_species / species * 100 AS endemic_pct, endemic_species / world * 100 AS world_loss_pct
FROM ranges GROUP BY dataset_type, period_group, cc, world
