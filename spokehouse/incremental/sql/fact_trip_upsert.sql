-- uses: delivered_trips, admitted_trips
WITH latest AS (
    SELECT * FROM delivered_trips
    WHERE is_delta AND dup_rank = 1 AND bike_id IS NOT NULL AND row_num IS NOT NULL
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY bike_id, row_num)
), changes AS (
    SELECT c.* FROM latest c ANTI JOIN admitted_trips s
        ON s.bike_id = c.bike_id AND s.row_num = c.row_num AND s.load_ts >= c.load_ts
), fact AS (
    SELECT * FROM admitted_trips ANTI JOIN changes USING (bike_id, row_num)
    UNION ALL
    SELECT * FROM changes WHERE is_admitted
)
SELECT bike_id, row_num, trip_date, start_time, stop_time,
    tripduration_seconds AS tripduration_sec, distance_km, load_ts AS src_load_ts_utc,
    if(is_delta, 'delta', 'stored') AS origin
FROM fact
