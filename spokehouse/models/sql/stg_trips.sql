-- uses: delivered_trips, run_clock
-- The columns of the view, in their order.
SELECT bike_id, row_num, trip_date, start_time, stop_time,
    start_station_id, start_station_name, start_lat, start_lng,
    end_station_id, end_station_name, end_lat, end_lng,
    user_type, birth_year, gender, tripduration_seconds AS tripduration_sec,
    duration_seconds_calc, distance_km, is_valid, error_reason, file_name,
    load_ts AS src_load_ts_utc, load_nz AS src_load_ts_nz,
    run_utc AS stg_load_ts_utc, run_nz AS stg_load_ts_nz,
    row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM delivered_trips, run_clock
WHERE dup_rank = 1 AND NOT is_delta
