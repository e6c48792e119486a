-- uses: star_build, delivered_weather, weather_members, admitted_trips, run_clock
WITH cities AS (
    SELECT DISTINCT city_id, city_name, city_findname, country, city_lat, city_lon, city_zoom
    FROM delivered_weather
    WHERE dup_rank = 1 AND city_id IS NOT NULL
), members AS (
    SELECT weather_sk, weather_id FROM weather_members UNION SELECT sha256('-1'), -1
), reports AS (
    SELECT *,
        load_ts = max(load_ts) OVER (PARTITION BY weather_date, weather_condition) AS is_latest
    FROM delivered_weather
    WHERE dup_rank = 1 AND is_valid
), conditions AS (
    SELECT weather_date, weather_condition, max(weather_id) FILTER (is_latest) AS weather_id
    FROM reports
    GROUP BY ALL
), daily_fact AS (
    SELECT 1 FROM (SELECT DISTINCT trip_date FROM admitted_trips)
    LEFT JOIN conditions ON weather_date = trip_date
    LEFT JOIN members USING (weather_id)
), enlarged(model, n) AS (
    VALUES ('dim_city', (SELECT count(*) + 1 FROM cities)),
        ('dim_weather', (SELECT count(*) FROM members)),
        ('fact_trips_daily', (SELECT count(*) FROM daily_fact))
)
SELECT model, n IS NOT NULL AS rebuilt, row_count AS rows_before,
    ifnull(n, row_count) AS rows_after,
    if(rows_after > 0, run_utc + to_days(rebuilt::INT), NULL) AS loaded_at
FROM run_clock, star_build LEFT JOIN enlarged USING (model)
WHERE layer = 'mart'
