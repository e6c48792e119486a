-- uses: admitted_trips, valid_reports
WITH days AS (
    SELECT weather_date, avg((severity <= 2)::INT) >= 0.5 AS wet
    FROM valid_reports
    WHERE weather_date IS NOT NULL
    GROUP BY weather_date
), totals AS (
    SELECT nullif(count(*) FILTER (wet), 0) AS wet_days,
        nullif(count(*) FILTER (NOT wet), 0) AS dry_days
    FROM days
)
SELECT start_station_id AS station_id,
    count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
    wet_trips / wet_days AS trips_per_wet_day, dry_trips / dry_days AS trips_per_dry_day,
    trips_per_wet_day / nullif(trips_per_dry_day, 0) AS wet_ratio
FROM totals, admitted_trips JOIN days ON weather_date = trip_date
WHERE start_station_id IS NOT NULL
GROUP BY start_station_id, wet_days, dry_days
