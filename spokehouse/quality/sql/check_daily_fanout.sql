-- uses: admitted_trips, valid_reports, fact_trips_daily
SELECT trip_date,
    (SELECT count(*) FROM admitted_trips t WHERE t.trip_date IS NOT DISTINCT FROM f.trip_date)
        AS trips,
    (SELECT count(DISTINCT severity) FROM valid_reports WHERE weather_date = f.trip_date)
        AS conditions,
    fact_rows, summed_trip_count, summed_trip_count - trip_count AS overcount
FROM (
    SELECT trip_date, trip_count, count(*) AS fact_rows,
        sum(trip_count)::BIGINT AS summed_trip_count
    FROM fact_trips_daily
    GROUP BY trip_date, trip_count
) f
