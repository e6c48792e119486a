-- uses: admitted_trips, valid_reports
WITH counted AS (
    SELECT weather_date, weather_condition AS kind, severity,
        count(*) OVER (PARTITION BY weather_date, severity) AS alike,
        count(*) OVER (PARTITION BY weather_date) AS reports,
        avg(temp_k) OVER (PARTITION BY weather_date) AS avg_temp_k
    FROM valid_reports
), dominant AS (
    SELECT DISTINCT ON (weather_date) * FROM counted ORDER BY alike DESC, severity
)
SELECT trip_date, count(*) AS trip_count, ifnull(reports, 0) AS report_count,
    ifnull(kind, 'Unknown') AS weather_condition, alike / reports AS condition_share, avg_temp_k
FROM admitted_trips LEFT JOIN dominant ON weather_date = trip_date
GROUP BY ALL
