-- What the rows of both sources have in common.
SELECT 'trips_clean' AS source_name, trip_date AS own_date, NOT is_duplicate AS may_pass,
    file_name, load_ts, row_hash, is_valid, dup_count, is_duplicate, dup_rank
FROM trips_clean
UNION ALL
SELECT 'weather_clean', weather_date, true,
    file_name, load_ts, row_hash, is_valid, dup_count, is_duplicate, dup_rank
FROM weather_clean
