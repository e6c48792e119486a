-- uses: stg_trips_daily, dim_weather
SELECT date_key, ifnull(weather_sk, sha256('-1')) AS weather_sk,
    trip_date, trip_count, avg_duration_sec, avg_distance_km, total_distance_km,
    avg_temp_k, avg_humidity_pct, avg_cloud_pct, avg_wind_speed, src_load_ts_utc, src_load_ts_nz,
    stg_load_ts_utc AS fact_load_ts_utc, stg_load_ts_nz AS fact_load_ts_nz
FROM stg_trips_daily LEFT JOIN (SELECT weather_id, weather_sk FROM dim_weather) USING (weather_id)
