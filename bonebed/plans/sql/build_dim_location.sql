WITH members AS (
    SELECT min((dataset_type, occurrence_no)) AS first_seen, lat, lng, cc, state, has_valid_coords
    FROM clean_rows GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen, lat, lng, cc, state, has_valid_coords) AS location_key,
    * EXCLUDE (first_seen)
FROM members
