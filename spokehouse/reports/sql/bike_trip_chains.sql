-- uses: admitted_trips
WITH marked AS (
    SELECT bike_id, start_time, stop_time, (start_time - to_seconds(900) <= max(stop_time) OVER (
        PARTITION BY bike_id ORDER BY start_time, stop_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE AS opens
    FROM admitted_trips
    WHERE bike_id IS NOT NULL AND stop_time >= start_time
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY bike_id ORDER BY start_time))::INT AS chain_num
    FROM marked
)
SELECT bike_id, chain_num, min(start_time) AS chain_start, max(stop_time) AS chain_end,
    count(*) AS trip_count
FROM numbered
GROUP BY ALL
