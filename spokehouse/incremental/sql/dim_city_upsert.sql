-- uses: delivered_weather
SELECT sha256(city_id::VARCHAR) AS city_sk,
    city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom,
    max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz, CASE
        WHEN bool_and(is_delta) THEN 'inserted'
        WHEN max(load_ts) IS DISTINCT FROM max(load_ts) FILTER (NOT is_delta)
            OR max(load_nz) IS DISTINCT FROM max(load_nz) FILTER (NOT is_delta) THEN 'updated'
        ELSE 'kept'
    END AS action
FROM delivered_weather
WHERE dup_rank = 1 AND city_id IS NOT NULL
GROUP BY ALL
