-- uses: delivered_weather, run_clock
-- The columns of the view, in their order.
SELECT city_id, weather_id, weather_date, time_num,
    city_name, city_findname, country, city_lat, city_lon, city_zoom,
    weather_main, weather_desc, weather_icon, weather_condition,
    temp_k, temp_min_k, temp_max_k, humidity_pct, pressure_hpa, cloud_pct, wind_speed, wind_deg,
    lang_index, lang_abbr, lang_link, lang_value, is_valid, error_reason, file_name,
    load_ts AS src_load_ts_utc, load_nz AS src_load_ts_nz,
    run_utc AS stg_load_ts_utc, run_nz AS stg_load_ts_nz,
    row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM delivered_weather, run_clock
WHERE dup_rank = 1 AND NOT is_delta
