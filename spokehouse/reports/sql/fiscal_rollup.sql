-- uses: admitted_trips
WITH dated AS (
    SELECT *, (year(trip_date) + (month(trip_date) > 3)::INT)::INT AS fiscal_year,
        ((quarter(trip_date) + 2) % 4 + 1)::INT AS fiscal_quarter,
        ((month(trip_date) + 8) % 12 + 1)::INT AS fiscal_month_num
    FROM admitted_trips
    WHERE year(trip_date) BETWEEN 1990 AND 2026
)
SELECT CASE grouping(fiscal_year, fiscal_quarter, fiscal_month_num)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS grain,
    fiscal_year, fiscal_quarter, fiscal_month_num,
    count(*) AS trip_count, count(DISTINCT bike_id) AS active_bikes,
    sum(tripduration_seconds)::BIGINT AS total_duration_sec,
    avg(tripduration_seconds) AS avg_duration_sec, sum(distance_km) AS total_distance_km
FROM dated
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, fiscal_month_num)
HAVING count(*) > 0
