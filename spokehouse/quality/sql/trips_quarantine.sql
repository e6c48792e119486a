-- uses: delivered_trips
SELECT bike_id, row_num, trip_date, file_name, load_ts, row_hash, error_reason, raw_record, CASE
    WHEN dup_rank IS NULL THEN 'RANK_UNKNOWN'
    WHEN dup_rank <> 1 THEN 'LATER_COPY'
    WHEN is_valid IS NULL THEN 'VALIDITY_UNKNOWN'
    WHEN NOT is_valid THEN 'INVALID'
    WHEN is_duplicate IS NULL THEN 'DUPLICATE_UNKNOWN'
    ELSE 'FLAGGED_DUPLICATE'
END AS drop_reason
FROM delivered_trips
WHERE NOT is_admitted AND NOT is_delta
