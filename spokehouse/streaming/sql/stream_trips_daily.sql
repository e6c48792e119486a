-- uses: stg_trips_daily
SELECT DISTINCT date_key, trip_date, trip_count, avg_duration_sec, avg_distance_km,
    total_distance_km
FROM stg_trips_daily
