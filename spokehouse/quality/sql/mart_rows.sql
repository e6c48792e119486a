-- uses: calendar_days, dim_city, dim_station, dim_user_type, dim_weather
-- uses: fact_trip, fact_trips_daily
-- Every row of the mart as text, without load times and with averages cut to ten digits.
SELECT 'dim_date' AS model, NULL::DATE AS trip_date, to_json(date_day) AS content
FROM calendar_days
UNION ALL
SELECT 'dim_city', NULL, to_json(t)
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%load_ts%') FROM dim_city) t
UNION ALL
SELECT 'dim_station', NULL, to_json(t)
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%load_ts%') FROM dim_station) t
UNION ALL
SELECT 'dim_user_type', NULL, to_json(t)
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%load_ts%') FROM dim_user_type) t
UNION ALL
SELECT 'dim_weather', NULL, to_json(t)
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%load_ts%') FROM dim_weather) t
UNION ALL
SELECT 'fact_trip', trip_date, to_json(t)
FROM (SELECT COLUMNS(lambda c: c NOT LIKE '%load_ts%') FROM fact_trip) t
UNION ALL
SELECT 'fact_trips_daily', trip_date, to_json((weather_sk, trip_count, [printf('%.9e', x) FOR x IN [
    avg_duration_sec, avg_distance_km, total_distance_km,
    avg_temp_k, avg_humidity_pct, avg_cloud_pct, avg_wind_speed
]]))
FROM fact_trips_daily
