WITH of_trips AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
        count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
    FROM trips_clean
), of_weather AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
        count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
    FROM weather_clean
), counted AS (
    SELECT 'trips_clean' AS source_name, * FROM of_trips UNPIVOT (n FOR column_name IN (*))
    UNION ALL
    SELECT 'weather_clean', * FROM of_weather UNPIVOT (n FOR column_name IN (*))
)
SELECT source_name, column_name, n[1] AS row_count, n[1] - n[2] AS null_count,
    n[2] - n[4] AS blank_count, n[3] AS distinct_count
FROM counted
