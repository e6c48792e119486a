-- uses: delivered_trips
WITH rides AS (
    SELECT *,
        (start_time, stop_time, start_station_id, end_station_id, tripduration_seconds,
            start_lat, start_lng, end_lat, end_lng, user_type) AS ride,
        max(load_ts) FILTER (is_delta AND dup_rank = 1)
            OVER (PARTITION BY bike_id, row_num) AS last_ts
    FROM delivered_trips
), known AS (
    SELECT DISTINCT ON (bike_id, row_num) * FROM rides WHERE is_admitted AND NOT is_delta
    ORDER BY load_ts DESC, trip_date DESC, start_time DESC, stop_time DESC,
        start_station_id DESC, end_station_id DESC, tripduration_seconds DESC,
        start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC, user_type DESC
)
SELECT d.bike_id, d.row_num, d.trip_date, d.file_name, d.load_ts,
    k.trip_date AS stored_trip_date, k.load_ts AS stored_load_ts, CASE
        WHEN d.bike_id IS NULL OR d.row_num IS NULL OR d.load_ts IS NULL THEN 'unkeyed'
        WHEN d.load_ts < d.last_ts OR d.load_ts <= k.load_ts THEN 'stale'
        WHEN NOT d.is_admitted THEN if(k.bike_id IS NULL, 'rejected', 'cancelled')
        WHEN k.bike_id IS NULL THEN 'new'
        WHEN d.trip_date IS DISTINCT FROM k.trip_date THEN 'moved'
        WHEN d.ride IS DISTINCT FROM k.ride THEN 'corrected'
        ELSE 'resent'
    END AS change
FROM rides d LEFT JOIN known k ON k.bike_id = d.bike_id AND k.row_num = d.row_num
    AND d.load_ts IS NOT NULL
WHERE d.is_delta AND d.dup_rank = 1
