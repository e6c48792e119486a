-- uses: delivered_trips, run_clock
SELECT DISTINCT sha256(member) AS user_type_sk, member AS user_type,
    run_utc AS dim_load_ts_utc, run_nz AS dim_load_ts_nz
FROM delivered_trips, run_clock
WHERE dup_rank = 1 AND NOT is_delta
