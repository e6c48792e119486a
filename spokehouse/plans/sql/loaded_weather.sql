-- uses: parsed_weather_lines
SELECT * FROM weather_clean
UNION ALL BY NAME
SELECT *, dup_rank > 1 AS is_duplicate FROM (
    SELECT * EXCLUDE (line_num),
        row_number() OVER (PARTITION BY raw_record, lang_index ORDER BY load_ts) + (
            SELECT count(*) FROM weather_clean s
            WHERE s.raw_record = n.raw_record AND s.lang_index IS NOT DISTINCT FROM n.lang_index
        ) AS dup_rank
    FROM parsed_weather_lines n
    WHERE error_reason IS DISTINCT FROM 'MALFORMED'
)
