-- uses: admitted_trips, valid_reports
WITH weather AS (
    SELECT floor(time_num / 3600) AS h, count(*) AS reports,
        count(*) FILTER (severity <= 2) AS wet, avg(temp_k) AS avg_temp_k
    FROM valid_reports
    GROUP BY h
)
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS trip_count,
    ifnull(reports, 0) AS report_count, ifnull(wet, 0) AS wet_reports, avg_temp_k
FROM admitted_trips LEFT JOIN weather ON h = floor(epoch(start_time) / 3600)
WHERE start_time IS NOT NULL
GROUP BY ALL
