-- uses: admitted_trips, calendar_days, run_clock
SELECT ifnull(date_key, -1) AS date_key,
    sha256(ifnull(start_station_id::VARCHAR, 'UNKNOWN')) AS start_station_sk,
    sha256(ifnull(end_station_id::VARCHAR, 'UNKNOWN')) AS end_station_sk,
    sha256(member) AS user_type_sk,
    trip_date, start_time, stop_time, tripduration_seconds AS tripduration_sec, distance_km,
    load_ts AS src_load_ts_utc, load_nz AS src_load_ts_nz,
    run_utc AS fact_load_ts_utc, run_nz AS fact_load_ts_nz
FROM run_clock, admitted_trips LEFT JOIN calendar_days ON date_day = trip_date
