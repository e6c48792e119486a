-- uses: fact_trip, stg_trips_daily, stg_weather, run_clock
WITH days AS (
    SELECT day::DATE AS d, year(day) <= 2020 AS is_early,
        (SELECT count(*) FROM fact_trip WHERE trip_date = day) AS trips,
        (SELECT count(*) FROM stg_trips_daily WHERE trip_date = day)
            * (SELECT count(DISTINCT weather_condition) FROM stg_weather WHERE weather_date = day)
            AS view_rows
    FROM generate_series(DATE '1990-01-01', DATE '2040-03-31', INTERVAL 1 DAY) AS days(day)
), months AS (
    SELECT (year(d) + (month(d) >= 4)::INT)::INT AS fiscal_year,
        ((month(d) + 8) % 12 + 1)::INT AS fiscal_month_num, count(*) AS day_count,
        max(run_utc + to_days(1 - is_early::INT)) AS loaded_at,
        sum(if(is_early, trips, 0))::BIGINT AS trips_before, sum(trips)::BIGINT AS trips_after,
        sum(if(is_early, view_rows, 0))::BIGINT AS view_rows_before,
        sum(view_rows)::BIGINT AS view_rows_after
    FROM days, run_clock
    GROUP BY ALL
)
SELECT * FROM months
UNION ALL
SELECT NULL, NULL, 0, NULL, (SELECT count(*) FROM fact_trip) - sum(trips_before)::BIGINT,
    (SELECT count(*) FROM fact_trip) - sum(trips_after)::BIGINT, 0, 0
FROM months
