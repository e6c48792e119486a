-- uses: admitted_trips
WITH timed AS (
    SELECT bike_id, start_time, stop_time,
        floor(epoch(start_time)) AS a, floor(epoch(stop_time)) AS b
    FROM admitted_trips
    WHERE bike_id IS NOT NULL AND b > a
), pieces AS (
    SELECT bike_id, m::DATE AS month_start,
        greatest(a, epoch(m)) AS lo, least(b, epoch(m + INTERVAL 1 MONTH)) AS hi
    FROM timed,
        unnest(range(date_trunc('month', start_time), stop_time, INTERVAL 1 MONTH)) AS months(m)
    WHERE hi > lo
), edges AS (
    SELECT bike_id, month_start, unnest([lo, hi]) AS t, unnest([1, -1]) AS change FROM pieces
), stretches AS (
    SELECT *, sum(change) OVER timeline AS riding, lead(t) OVER timeline - t AS seconds
    FROM edges
    WINDOW timeline AS (PARTITION BY bike_id, month_start ORDER BY t)
)
SELECT bike_id, month_start, count(*) // 2 AS trip_count,
    (sum(seconds) FILTER (riding > 0))::BIGINT AS busy_seconds,
    busy_seconds / (day(last_day(month_start)) * 86400) AS utilization
FROM stretches
GROUP BY bike_id, month_start
