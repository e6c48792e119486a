WITH means AS (
    SELECT weather_date, weather_condition AS kind,
        avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
        avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed
    FROM {stg_weather}
    GROUP BY weather_date, weather_condition
)
SELECT sha2(string(trip_date) || '|' || kind, 256) AS date_weather_sk, date_key, trip_date,
    kind AS weather_condition, trip_count, avg_duration_sec, total_distance_km, avg_distance_km,
    means.* EXCEPT (weather_date, kind), stg_load_ts_utc, stg_load_ts_nz
FROM {stg_trips_daily} JOIN means ON weather_date = trip_date
WHERE trip_date IN (SELECT date_day FROM {dim_date})
