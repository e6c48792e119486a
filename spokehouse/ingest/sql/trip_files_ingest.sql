-- uses: parsed_trip_lines
SELECT * EXCLUDE (load_ts, raw_record) FROM parsed_trip_lines
