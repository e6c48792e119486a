WITH RECURSIVE records AS MATERIALIZED (
    SELECT row_number() OVER () AS n, weather_date,
        if(json_type(try_cast(raw_record AS JSON)) = 'OBJECT', raw_record, NULL)::JSON AS doc
    FROM weather_clean
    WHERE dup_rank = 1 AND raw_record IS NOT NULL
), nodes(n, weather_date, steps, node) AS (
    SELECT n, weather_date, '', doc FROM records
    UNION ALL
    SELECT n, weather_date, steps || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
        child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), leaves AS (
    SELECT n, weather_date, if(steps = '', '$', steps[2:]) AS path, CASE
        WHEN steps = '' AND node IS NULL THEN 'malformed'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    END AS json_type
    FROM nodes
)
SELECT path, json_type, count(DISTINCT n) AS row_count,
    min(weather_date) AS first_date, max(weather_date) AS last_date
FROM leaves
WHERE json_type IS NOT NULL
GROUP BY path, json_type
