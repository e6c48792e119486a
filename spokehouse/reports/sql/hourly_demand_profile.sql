-- uses: admitted_trips
SELECT member AS user_type, isodow(start_time)::INT AS day_of_week_iso,
    hour(start_time)::INT AS hour_of_day, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY member) AS type_share,
    quantile_cont(tripduration_seconds::DOUBLE, 0.5) AS median_duration_sec,
    quantile_cont(tripduration_seconds::DOUBLE, 0.9) AS p90_duration_sec
FROM admitted_trips
WHERE start_time IS NOT NULL
GROUP BY member, day_of_week_iso, hour_of_day
