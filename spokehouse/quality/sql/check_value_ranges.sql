-- uses: admitted_trips, valid_reports
WITH ranges(source_name, measure, lo, hi) AS (VALUES
    ('trips_clean', 'start_lat', -90, 90), ('trips_clean', 'start_lng', -180, 180),
    ('trips_clean', 'end_lat', -90, 90), ('trips_clean', 'end_lng', -180, 180),
    ('trips_clean', 'start_km_from_zero', 1, 40000), ('trips_clean', 'end_km_from_zero', 1, 40000),
    ('trips_clean', 'distance_km', 0, 100),
    ('trips_clean', 'gender', 0, 2), ('trips_clean', 'rider_age', 10, 99),
    ('trips_clean', 'tripduration_seconds', 1, 86400),
    ('weather_clean', 'temp_k', 180, 335), ('weather_clean', 'humidity_pct', 0, 100),
    ('weather_clean', 'pressure_hpa', 850, 1100), ('weather_clean', 'cloud_pct', 0, 100),
    ('weather_clean', 'wind_speed', 0, 120), ('weather_clean', 'wind_deg', 0, 360)
), measures AS (
    SELECT start_lat, start_lng, end_lat, end_lng, gender, distance_km,
        6371 * acos(cos(radians(start_lat)) * cos(radians(start_lng))) AS start_km_from_zero,
        6371 * acos(cos(radians(end_lat)) * cos(radians(end_lng))) AS end_km_from_zero,
        year(trip_date) - birth_year AS rider_age, tripduration_seconds
    FROM admitted_trips
    UNION ALL BY NAME
    SELECT temp_k, humidity_pct, pressure_hpa, cloud_pct, wind_speed, wind_deg FROM valid_reports
)
SELECT source_name, measure, count(x) AS value_count, count(*) FILTER (x < lo) AS too_low,
    count(*) FILTER (x > hi) AS too_high, min(x) AS min_value, max(x) AS max_value,
    too_low + too_high = 0 AS passed
FROM ranges LEFT JOIN (SELECT * FROM measures UNPIVOT (x FOR measure IN (*))) USING (measure)
GROUP BY source_name, measure
