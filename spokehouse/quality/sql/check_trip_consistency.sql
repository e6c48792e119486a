-- uses: admitted_trips
SELECT bike_id, row_num, trip_date, start_time, tripduration_seconds,
    (floor(epoch(stop_time)) - floor(epoch(start_time)))::BIGINT AS elapsed_sec,
    bike_id IS NULL OR trip_date IS NULL OR elapsed_sec IS NULL OR tripduration_seconds IS NULL
        AS is_incomplete,
    (trip_date <> start_time::DATE) IS TRUE AS date_mismatch,
    (abs(tripduration_seconds - elapsed_sec) > 1 OR abs(duration_seconds_calc - elapsed_sec) > 1)
        IS TRUE AS duration_mismatch,
    (least(tripduration_seconds, elapsed_sec) <= 0) IS TRUE AS not_positive
FROM admitted_trips
WHERE is_incomplete OR date_mismatch OR duration_mismatch OR not_positive
