-- uses: delivered_trips, dim_station, dim_user_type, run_clock
SELECT strftime(trip_date, '%Y%m%d')::INT AS date_key,
    ifnull(origin.station_sk, sha256('-1')) AS start_station_sk,
    ifnull(destination.station_sk, sha256('-1')) AS end_station_sk,
    sha256(if(upper(user_type) IN (SELECT user_type FROM dim_user_type),
        upper(user_type), 'UNKNOWN')) AS user_type_sk,
    trip_date, start_time, stop_time, tripduration_seconds AS tripduration_sec, distance_km,
    load_ts AS src_load_ts_utc, load_nz AS src_load_ts_nz,
    run_utc + INTERVAL 1 DAY AS fact_load_ts_utc, run_nz + INTERVAL 1 DAY AS fact_load_ts_nz
FROM run_clock, delivered_trips
LEFT JOIN dim_station origin ON origin.station_id = start_station_id
LEFT JOIN dim_station destination ON destination.station_id = end_station_id
WHERE is_admitted
