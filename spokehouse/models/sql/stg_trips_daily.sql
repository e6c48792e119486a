-- uses: admitted_trips, valid_reports, run_clock
WITH days AS (
    SELECT trip_date, count(*) AS n, avg(tripduration_seconds) AS seconds,
        avg(distance_km) AS mean_km, sum(distance_km) AS all_km
    FROM admitted_trips
    GROUP BY trip_date
), reports AS (
    SELECT *,
        load_ts = max(load_ts) OVER (PARTITION BY weather_date, weather_condition) AS is_latest
    FROM valid_reports
)
SELECT strftime(trip_date, '%Y%m%d')::INT AS date_key, trip_date,
    upper(weather_condition) AS weather_condition,
    max(city_id) AS city_id, max(weather_id) FILTER (is_latest) AS weather_id,
    n AS trip_count, seconds AS avg_duration_sec,
    mean_km AS avg_distance_km, all_km AS total_distance_km,
    avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
    avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed,
    max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz,
    run_utc AS stg_load_ts_utc, run_nz AS stg_load_ts_nz
FROM run_clock, days LEFT JOIN reports ON weather_date = trip_date
GROUP BY ALL
