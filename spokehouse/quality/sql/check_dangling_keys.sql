-- uses: fact_trip, fact_trips_daily, dim_station, calendar_days
WITH dangling(fact_name, column_name, key_value) AS (
    SELECT 'fact_trip', 'date_key', date_key::VARCHAR
    FROM fact_trip ANTI JOIN calendar_days USING (date_key)
    UNION ALL
    SELECT 'fact_trip', 'start_station_sk', start_station_sk
    FROM fact_trip ANTI JOIN dim_station ON station_sk = start_station_sk
    UNION ALL
    SELECT 'fact_trip', 'end_station_sk', end_station_sk
    FROM fact_trip ANTI JOIN dim_station ON station_sk = end_station_sk
    UNION ALL
    SELECT 'fact_trip', 'user_type_sk', user_type_sk
    FROM fact_trip ANTI JOIN dim_user_type USING (user_type_sk)
    UNION ALL
    SELECT 'fact_trips_daily', 'date_key', date_key::VARCHAR
    FROM fact_trips_daily ANTI JOIN calendar_days USING (date_key)
    UNION ALL
    SELECT 'fact_trips_daily', 'weather_sk', weather_sk
    FROM fact_trips_daily ANTI JOIN dim_weather USING (weather_sk)
)
SELECT *, count(*) AS row_count FROM dangling GROUP BY ALL
