-- uses: admitted_trips
WITH weeks AS (
    SELECT date_trunc('week', trip_date)::DATE AS monday, member, count(*) AS n,
        count(*) FILTER (isodow(trip_date) > 5) AS weekend
    FROM admitted_trips
    WHERE year(trip_date) BETWEEN 1990 AND 2026
    GROUP BY ALL
)
SELECT w.monday AS week_start_date, week(w.monday)::INT AS week_of_year, w.member AS user_type,
    w.n AS trip_count, w.weekend AS weekend_trips,
    w.n / sum(w.n) OVER (PARTITION BY w.monday) AS week_share,
    ifnull(a.n, 0) AS prior_week_trips, ifnull(b.n, 0) AS prior_year_trips
FROM weeks w
LEFT JOIN weeks a ON a.member = w.member AND a.monday = w.monday - 7
LEFT JOIN weeks b ON b.member = w.member AND b.monday = w.monday - 364
