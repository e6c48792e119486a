-- uses: admitted_trips, valid_reports
WITH observations AS (
    SELECT make_timestamp(time_num * 1000000) AS weather_time,
        arg_min(weather_condition, severity) AS weather_condition,
        avg(temp_k) AS temp_k, avg(wind_speed) AS wind_speed
    FROM valid_reports
    WHERE time_num IS NOT NULL
    GROUP BY time_num
), latest AS (
    SELECT bike_id, row_num, start_time, weather_time AS reported
    FROM admitted_trips ASOF LEFT JOIN observations ON start_time >= weather_time
)
SELECT bike_id, row_num, start_time, observations.*
FROM latest LEFT JOIN observations
    ON weather_time = reported AND start_time <= weather_time + INTERVAL 3 HOUR
