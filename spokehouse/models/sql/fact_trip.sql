-- uses: admitted_trips, dim_user_type, run_clock
-- Every station id of an admitted trip is in the dimension; -1 finds the unknown member as well.
SELECT strftime(trip_date, '%Y%m%d')::INT AS date_key,
    sha256(origin) AS start_station_sk, sha256(destination) AS end_station_sk,
    sha256(if(upper(user_type) IN (SELECT user_type FROM dim_user_type),
        upper(user_type), 'UNKNOWN')) AS user_type_sk,
    trip_date, start_time, stop_time, tripduration_seconds AS tripduration_sec, distance_km,
    load_ts AS src_load_ts_utc, load_nz AS src_load_ts_nz,
    run_utc AS fact_load_ts_utc, run_nz AS fact_load_ts_nz
FROM run_clock, admitted_trips,
    unnest(if(start_station_id = -1, ['-1', 'UNKNOWN'], [ifnull(start_station_id, -1)::VARCHAR]))
        AS origins(origin),
    unnest(if(end_station_id = -1, ['-1', 'UNKNOWN'], [ifnull(end_station_id, -1)::VARCHAR]))
        AS destinations(destination)
