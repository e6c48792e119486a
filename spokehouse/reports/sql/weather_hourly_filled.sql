-- uses: valid_reports
WITH instants AS (
    SELECT city_id, time_num, avg(temp_k) AS t
    FROM valid_reports
    WHERE city_id IS NOT NULL AND time_num IS NOT NULL AND temp_k IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT city_id, floor(time_num / 3600)::BIGINT AS h, count(*) AS n, avg(t) AS t
    FROM instants
    GROUP BY ALL
), spans AS (
    SELECT *, lead(h) OVER city AS next_h, lead(t) OVER city AS next_t
    FROM hours
    WINDOW city AS (PARTITION BY city_id ORDER BY h)
    QUALIFY next_h - h <= 24
)
SELECT city_id, make_timestamp(h * 3600000000) AS hour_start, n AS observations, t AS temp_k,
    false AS is_filled
FROM hours
UNION ALL
SELECT city_id, make_timestamp(g * 3600000000), 0,
    (t * (next_h - g) + next_t * (g - h)) / (next_h - h), true
FROM spans, unnest(range(h + 1, next_h)) AS gaps(g)
