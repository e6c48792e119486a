-- The cleansed trips and their next delivery. The distance is taken from the straight line through
-- the globe, as a check on the haversine formula that the jobs use.
WITH both_tables AS (
    SELECT *, false AS is_delta FROM trips_clean
    UNION ALL
    SELECT *, true FROM trips_delta
), chords AS (
    SELECT *, sqrt(
        (cos(radians(start_lat)) * cos(radians(start_lng))
            - cos(radians(end_lat)) * cos(radians(end_lng))) ** 2
        + (cos(radians(start_lat)) * sin(radians(start_lng))
            - cos(radians(end_lat)) * sin(radians(end_lng))) ** 2
        + (sin(radians(start_lat)) - sin(radians(end_lat))) ** 2
    ) AS chord
    FROM both_tables
)
SELECT * EXCLUDE (chord),
    2 * 6371 * asin(if(chord > 2, 1, chord / 2)) AS distance_km,
    timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_nz,
    coalesce(dup_rank = 1 AND is_valid AND NOT is_duplicate, false) AS is_admitted,
    if(trim(user_type, ' ') <> '', trim(user_type, ' '), 'UNKNOWN') AS member
FROM chords
