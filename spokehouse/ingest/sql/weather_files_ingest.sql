-- uses: parsed_weather_lines
SELECT * EXCLUDE (load_ts, raw_record) FROM parsed_weather_lines
