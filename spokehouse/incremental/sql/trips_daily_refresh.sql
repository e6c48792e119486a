-- uses: delivered_trips, delivered_weather
WITH days AS (
    SELECT trip_date, count(*) AS trip_count, avg(tripduration_seconds) AS avg_duration_sec,
        avg(distance_km) AS avg_distance_km, sum(distance_km) AS total_distance_km,
        bool_or(is_delta) AS has_new_trips
    FROM delivered_trips
    WHERE is_admitted
    GROUP BY trip_date
), conditions AS (
    SELECT weather_date, upper(weather_condition) AS kind,
        avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
        avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed,
        bool_or(is_delta) AS has_new_reports
    FROM delivered_weather
    WHERE dup_rank = 1 AND is_valid
    GROUP BY ALL
)
SELECT trip_date, kind AS weather_condition, trip_count,
    avg_duration_sec, avg_distance_km, total_distance_km,
    avg_temp_k, avg_humidity_pct, avg_cloud_pct, avg_wind_speed,
    bool_or(has_new_trips OR has_new_reports IS TRUE) OVER (PARTITION BY trip_date) AS refreshed
FROM days LEFT JOIN conditions ON weather_date = trip_date
