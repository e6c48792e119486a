-- uses: star_build
WITH keys(model, key) AS (
    SELECT 'stg_trips', bike_id || '/' || row_num FROM stg_trips
    UNION ALL SELECT 'stg_trips_daily_weather', date_weather_sk FROM stg_trips_daily_weather
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM calendar_days
    UNION ALL SELECT 'dim_city', city_sk FROM dim_city
    UNION ALL SELECT 'dim_station', station_sk FROM dim_station
    UNION ALL SELECT 'dim_user_type', user_type_sk FROM dim_user_type
    UNION ALL SELECT 'dim_weather', weather_sk FROM dim_weather
    UNION ALL SELECT 'fact_trips_daily', date_key || '/' || weather_sk FROM fact_trips_daily
), filled AS (
    SELECT model, key, count(*) AS n FROM keys WHERE key IS NOT NULL GROUP BY ALL
)
SELECT model, row_count, (row_count - ifnull(sum(n), 0))::BIGINT AS null_key_rows,
    count(*) FILTER (n > 1) AS repeated_keys, ifnull(sum(n - 1), 0)::BIGINT AS surplus_rows,
    null_key_rows + repeated_keys = 0 AS passed
FROM star_build LEFT JOIN filled USING (model)
WHERE model LIKE 'dim%' OR model IN ('stg_trips', 'stg_trips_daily_weather', 'fact_trips_daily')
GROUP BY model, row_count
