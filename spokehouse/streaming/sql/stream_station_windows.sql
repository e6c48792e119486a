-- uses: admitted_trips
SELECT start_station_id AS station_id,
    time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(15 * back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS departures,
    min(start_time) AS first_departure, max(start_time) AS last_departure
FROM admitted_trips, range(4) AS quarters(back)
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY station_id, window_start
HAVING departures >= 2
