-- uses: parsed_trip_lines
SELECT * FROM trips_clean
UNION ALL BY NAME
SELECT *, dup_rank > 1 AS is_duplicate FROM (
    SELECT * EXCLUDE (line_num),
        row_number() OVER (PARTITION BY raw_record ORDER BY load_ts)
            + (SELECT count(*) FROM trips_clean s WHERE s.raw_record = n.raw_record) AS dup_rank
    FROM parsed_trip_lines n
    WHERE error_reason IS DISTINCT FROM 'MALFORMED'
)
