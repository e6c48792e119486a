WITH split AS (
    SELECT file_name, line_num, load_ts, raw_record,
        regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written,
        len(written) = 16 AND array_to_string(written, ',') = raw_record AS is_csv,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN written] AS f
    FROM trip_lines
    WHERE raw_record <> '' AND NOT starts_with(raw_record, 'bike_id,')
), checked AS (
    SELECT file_name, line_num, load_ts, raw_record, is_csv AND list_bool_and([
        f[i] IS NULL OR CASE
            WHEN i IN (1, 2, 5, 9)
                THEN f[i] SIMILAR TO '[+-]?\d+' AND try_cast(f[i] AS BIGINT) IS NOT NULL
            WHEN i IN (14, 15, 16)
                THEN f[i] SIMILAR TO '[+-]?\d+' AND try_cast(f[i] AS INT) IS NOT NULL
            WHEN i IN (7, 8, 11, 12)
                THEN f[i] SIMILAR TO '[+-]?[\d.]+' AND isfinite(try_cast(f[i] AS DOUBLE)) IS TRUE
            WHEN i IN (3, 4)
                THEN len(f[i]) = 19 AND (try_cast(f[i] AS TIMESTAMP)::VARCHAR = f[i]) IS TRUE
            ELSE true
        END FOR i IN range(1, 17)
    ]) AS is_well_formed, if(is_well_formed, f, NULL) AS v
    FROM split
), parsed AS (
    SELECT file_name, line_num, load_ts, raw_record,
        v[1]::BIGINT AS bike_id, v[2]::BIGINT AS row_num,
        v[3]::TIMESTAMP AS start_time, v[4]::TIMESTAMP AS stop_time,
        v[5]::BIGINT AS start_station_id, v[6] AS start_station_name,
        v[7]::DOUBLE AS start_lat, v[8]::DOUBLE AS start_lng,
        v[9]::BIGINT AS end_station_id, v[10] AS end_station_name,
        v[11]::DOUBLE AS end_lat, v[12]::DOUBLE AS end_lng,
        v[13] AS user_type, v[14]::INT AS birth_year, v[15]::INT AS gender,
        v[16]::INT AS tripduration_seconds, start_time::DATE AS trip_date,
        date_diff('second', start_time, stop_time) AS duration_seconds_calc,
        CASE
            WHEN NOT is_well_formed THEN 'MALFORMED'
            WHEN bike_id IS NULL OR duration_seconds_calc IS NULL THEN 'MISSING_VALUE'
            WHEN duration_seconds_calc < 0 THEN 'STOP_BEFORE_START'
        END AS reason
    FROM checked
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid, reason AS error_reason FROM parsed
