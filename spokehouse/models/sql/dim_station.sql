-- uses: stg_station, run_clock
WITH members AS (
    SELECT sha256(station_id::VARCHAR) AS station_sk, * EXCLUDE (stg_load_ts_utc, stg_load_ts_nz)
    FROM stg_station
    UNION ALL
    SELECT sha256('UNKNOWN'), -1, 'UNKNOWN', NULL, NULL, NULL, NULL
)
SELECT members.*, run_utc AS dim_load_ts_utc, run_nz AS dim_load_ts_nz FROM members, run_clock
