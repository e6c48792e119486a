-- uses: admitted_trips
WITH pairs AS (
    SELECT bike_id, lag(end_station_id) OVER timeline AS from_station_id,
        start_station_id AS to_station_id, lag(stop_time) OVER timeline AS left_at, start_time
    FROM admitted_trips
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL
    WINDOW timeline AS (
        PARTITION BY bike_id
        ORDER BY start_time, stop_time, start_station_id NULLS LAST, end_station_id NULLS LAST
    )
)
SELECT from_station_id, to_station_id, count(*) AS relocations, count(DISTINCT bike_id) AS bikes,
    avg(floor(epoch(start_time)) - floor(epoch(left_at))) AS avg_idle_sec
FROM pairs
WHERE from_station_id <> to_station_id AND start_time >= left_at
GROUP BY ALL
