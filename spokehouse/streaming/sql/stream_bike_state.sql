-- uses: admitted_trips
SELECT bike_id, count(*) AS trip_count, ifnull(sum(distance_km), 0) AS odometer_km,
    max(stop_time) AS last_stop_time,
    first(end_station_id ORDER BY stop_time DESC, end_station_id DESC NULLS LAST)
        AS last_station_id
FROM admitted_trips
WHERE bike_id IS NOT NULL AND stop_time IS NOT NULL
GROUP BY bike_id
