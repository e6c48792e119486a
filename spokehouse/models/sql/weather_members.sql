-- uses: delivered_weather
-- The members that the cleansed weather gives, and those that its next delivery gives.
WITH variants AS (
    SELECT is_delta,
        sha256(concat(weather_id, '|', weather_main, '|', weather_desc)) AS weather_sk,
        weather_id, weather_main, weather_desc, weather_icon, weather_condition,
        max(load_ts) AS src_load_ts_utc, max(load_nz) AS src_load_ts_nz
    FROM delivered_weather
    WHERE dup_rank = 1 AND weather_id IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (is_delta, weather_sk) *
FROM variants
ORDER BY src_load_ts_utc DESC NULLS FIRST, src_load_ts_nz DESC NULLS FIRST,
    weather_icon DESC NULLS FIRST, weather_condition DESC,
    weather_main DESC NULLS FIRST, weather_desc DESC NULLS FIRST
