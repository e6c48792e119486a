-- uses: admitted_trips, calendar_days
WITH days AS (
    SELECT date_day, count(trip_date) AS trip_count,
        (year(date_day) + (month(date_day) > 3)::INT)::INT AS fiscal_year
    FROM calendar_days LEFT JOIN admitted_trips ON trip_date = date_day
    GROUP BY date_day
)
SELECT date_day, trip_count,
    avg(trip_count) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS avg_7d,
    avg(trip_count) OVER (ORDER BY date_day ROWS 27 PRECEDING) AS avg_28d, fiscal_year,
    (sum(trip_count) OVER (PARTITION BY fiscal_year ORDER BY date_day))::BIGINT AS fiscal_ytd_trips
FROM days
WHERE date_day BETWEEN (SELECT min(date_day) FROM days WHERE trip_count > 0)
    AND (SELECT max(date_day) FROM days WHERE trip_count > 0)
