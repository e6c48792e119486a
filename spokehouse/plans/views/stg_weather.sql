WITH first_copies AS (
    SELECT *, lower(concat_ws('/', weather_main, weather_desc)) AS wording
    FROM {weather_clean}
    WHERE dup_rank = 1
)
SELECT city_id, weather_id, weather_date, time_num,
    city_name, city_findname, country, city_lat, city_lon, city_zoom,
    weather_main, weather_desc, weather_icon,
    CASE
        WHEN contains(wording, 'rain') OR contains(lower(weather_desc), 'drizzle') THEN 'Rain'
        WHEN contains(wording, 'snow') THEN 'Snow'
        WHEN contains(wording, 'cloud') THEN 'Clouds'
        ELSE 'Clear'
    END AS weather_condition,
    temp_k, temp_min_k, temp_max_k, humidity_pct, pressure_hpa, cloud_pct, wind_speed, wind_deg,
    lang_index, lang_abbr, lang_link, lang_value, is_valid, error_reason, file_name,
    load_ts AS src_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', load_ts) AS src_load_ts_nz,
    {run_time} AS stg_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', {run_time}) AS stg_load_ts_nz,
    row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM first_copies
