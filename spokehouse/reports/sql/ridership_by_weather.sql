-- uses: admitted_trips, valid_reports
WITH counted AS (
    SELECT floor(time_num / 3600) AS h, weather_condition, severity,
        count(*) OVER (PARTITION BY h, severity) AS alike,
        (floor(max(temp_k) OVER (PARTITION BY h) / 5) * 5)::INT AS temp_band_k
    FROM valid_reports
    WHERE time_num IS NOT NULL AND temp_k IS NOT NULL
), hours AS (
    SELECT DISTINCT ON (h) * FROM counted ORDER BY alike DESC, severity
)
SELECT weather_condition, temp_band_k, count(DISTINCT h) AS hour_count,
    count(start_time) AS trip_count, trip_count / hour_count AS trips_per_hour,
    avg(tripduration_seconds) AS avg_duration_sec
FROM hours LEFT JOIN admitted_trips ON h = floor(epoch(start_time) / 3600)
GROUP BY weather_condition, temp_band_k
