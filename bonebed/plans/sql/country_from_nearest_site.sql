WITH located AS (
    SELECT DISTINCT lat, lng, cc FROM raw_rows WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), distances AS (
    SELECT a.lat, a.lng, b.cc AS proposed_cc, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
    ))))::BIGINT AS distance_m
    FROM located a, located b WHERE a.cc IS NULL AND b.cc IS NOT NULL
), best AS (
    SELECT * FROM distances WHERE distance_m <= 100000
    QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance_m, proposed_cc) = 1
)
SELECT dataset_type, occurrence_no, lat, lng, proposed_cc, distance_m
FROM raw_rows LEFT JOIN best USING (lat, lng) WHERE cc IS NULL
