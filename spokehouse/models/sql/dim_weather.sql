-- uses: weather_members, run_clock
WITH members AS (
    SELECT * EXCLUDE (is_delta) FROM weather_members WHERE NOT is_delta
    UNION ALL
    SELECT sha256('-1'), -1, 'Unknown', 'Unknown', NULL, 'Unknown', NULL, NULL
)
SELECT members.*, run_utc AS dim_load_ts_utc, run_nz AS dim_load_ts_nz FROM members, run_clock
