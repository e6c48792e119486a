WITH days AS (
    SELECT trip_date, count(*) AS trip_count, avg(tripduration_sec) AS avg_duration_sec,
        avg(distance_km) AS avg_distance_km, sum(distance_km) AS total_distance_km
    FROM {stg_trips}
    WHERE is_valid AND NOT is_duplicate
    GROUP BY trip_date
), conditions AS (
    SELECT weather_date, weather_condition AS kind, max(city_id) AS city_id,
        max(if(src_load_ts_utc IS NULL, NULL, (src_load_ts_utc, weather_id))) AS latest,
        avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
        avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed,
        max(src_load_ts_utc) AS src_load_ts_utc, max(src_load_ts_nz) AS src_load_ts_nz
    FROM {stg_weather}
    WHERE is_valid
    GROUP BY weather_date, weather_condition
)
SELECT year(trip_date) * 10000 + month(trip_date) * 100 + day(trip_date) AS date_key, trip_date,
    upper(kind) AS weather_condition, city_id, latest.weather_id, days.* EXCEPT (trip_date),
    conditions.* EXCEPT (weather_date, kind, city_id, latest),
    {run_time} AS stg_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', {run_time}) AS stg_load_ts_nz
FROM days LEFT JOIN conditions ON weather_date = trip_date
