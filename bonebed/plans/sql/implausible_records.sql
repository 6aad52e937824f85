WITH tested AS (
    SELECT *, unnest([
        CASE WHEN min_ma > max_ma THEN 'swapped_ages' END,
        CASE WHEN abs(max_ma - min_ma) > 79 THEN 'vague_age' END,
        CASE WHEN mid_ma < 66 OR mid_ma > 252 THEN 'outside_mesozoic' END,
        CASE WHEN (lat IS NULL) <> (lng IS NULL) THEN 'half_a_position' END,
        CASE WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'off_the_map' END
    ]) AS problem
    FROM clean_rows
)
SELECT dataset_type, occurrence_no, problem, max_ma, min_ma, lat, lng FROM tested WHERE problem IS NOT NULL
