-- uses: stg_weather, run_clock
WITH members AS (
    SELECT city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom,
        max(src_load_ts_utc) AS src_load_ts_utc, max(src_load_ts_nz) AS src_load_ts_nz
    FROM stg_weather
    WHERE city_id IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT -1, 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, run_utc, run_nz FROM run_clock
)
SELECT sha256(city_id::VARCHAR) AS city_sk, members.*,
    run_utc AS dim_load_ts_utc, run_nz AS dim_load_ts_nz
FROM members, run_clock
