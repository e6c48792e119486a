WITH objects AS (
    SELECT file_name, line_num, load_ts, raw_record,
        if(json_type(try_cast(raw_record AS JSON)) = 'OBJECT', raw_record, NULL)::JSON AS doc,
        [format('$.weather[{}].weather_id', n)
            FOR n IN range(ifnull(json_array_length(doc, '$.weather'), 0)::BIGINT)] AS codes
    FROM weather_lines
    WHERE raw_record <> ''
), checked AS (
    SELECT file_name, line_num, load_ts, raw_record, if(
        list_bool_and([
            ifnull(json_type(doc, p), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            FOR p IN codes || [
                '$.time_num', '$.city.city_id', '$.city.city_lat', '$.city.city_lon',
                '$.city.city_zoom', '$.main.temp_k',
                '$.main.temp_min_k', '$.main.temp_max_k', '$.main.humidity_pct',
                '$.main.pressure_hpa', '$.main.cloud_pct', '$.main.wind_speed', '$.main.wind_deg'
            ]
        ]) AND list_bool_and([
            try_cast(doc ->> p AS BIGINT) IS NOT DISTINCT FROM try_cast(doc ->> p AS DOUBLE)
            FOR p IN codes || ['$.time_num', '$.city.city_id']
        ]) AND try_cast(doc ->> '$.city.city_zoom' AS INT)
            IS NOT DISTINCT FROM try_cast(doc ->> '$.city.city_zoom' AS DOUBLE),
        doc, NULL) AS j
    FROM objects
), entries AS (
    SELECT *, j -> 'city' AS c, j -> '$.weather[0]' AS w, j -> 'main' AS m,
        unnest(if(json_array_length(j, '$.langs') > 0,
            range(json_array_length(j, '$.langs')::BIGINT), [NULL])) AS i
    FROM checked
), parsed AS (
    SELECT file_name, line_num, load_ts, raw_record, (j ->> 'time_num')::BIGINT AS time_num,
        make_timestamp(time_num * 1000000)::DATE AS weather_date,
        (c ->> 'city_id')::BIGINT AS city_id, c ->> 'city_name' AS city_name,
        c ->> 'city_findname' AS city_findname, c ->> 'country' AS country,
        (c ->> 'city_lat')::DOUBLE AS city_lat, (c ->> 'city_lon')::DOUBLE AS city_lon,
        (c ->> 'city_zoom')::INT AS city_zoom, (w ->> 'weather_id')::BIGINT AS weather_id,
        w ->> 'weather_main' AS weather_main, w ->> 'weather_desc' AS weather_desc,
        w ->> 'weather_icon' AS weather_icon, (m ->> 'temp_k')::DOUBLE AS temp_k,
        (m ->> 'temp_min_k')::DOUBLE AS temp_min_k, (m ->> 'temp_max_k')::DOUBLE AS temp_max_k,
        (m ->> 'humidity_pct')::DOUBLE AS humidity_pct,
        (m ->> 'pressure_hpa')::DOUBLE AS pressure_hpa, (m ->> 'cloud_pct')::DOUBLE AS cloud_pct,
        (m ->> 'wind_speed')::DOUBLE AS wind_speed, (m ->> 'wind_deg')::DOUBLE AS wind_deg,
        i::VARCHAR AS lang_index, j ->> format('$.langs[{}].lang_abbr', i) AS lang_abbr,
        j ->> format('$.langs[{}].lang_link', i) AS lang_link,
        j ->> format('$.langs[{}].lang_value', i) AS lang_value,
        CASE
            WHEN j IS NULL THEN 'MALFORMED'
            WHEN time_num IS NULL OR city_id IS NULL THEN 'MISSING_VALUE'
        END AS reason
    FROM entries
)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid, reason AS error_reason FROM parsed
