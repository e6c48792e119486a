WITH first_copies AS (
    SELECT *, pow(sin(radians(end_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat))
        * pow(sin(radians(end_lng - start_lng) / 2), 2) AS spread
    FROM {trips_clean}
    WHERE dup_rank = 1
)
SELECT * EXCEPT (
        tripduration_seconds, duration_seconds_calc, is_valid, error_reason, file_name, load_ts,
        row_hash, dup_count, is_duplicate, dup_rank, raw_record, spread
    ),
    tripduration_seconds AS tripduration_sec, duration_seconds_calc,
    2 * 6371 * asin(sqrt(CASE WHEN spread > 1 THEN 1 WHEN spread < 0 THEN 0 ELSE spread END))
        AS distance_km,
    is_valid, error_reason, file_name,
    load_ts AS src_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', load_ts) AS src_load_ts_nz,
    {run_time} AS stg_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', {run_time}) AS stg_load_ts_nz,
    row_hash, dup_count, is_duplicate, dup_rank, raw_record
FROM first_copies
