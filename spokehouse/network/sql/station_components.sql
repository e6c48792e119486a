-- uses: admitted_trips
WITH RECURSIVE links(a, b) AS (
    SELECT start_station_id, end_station_id FROM admitted_trips
    UNION
    SELECT end_station_id, start_station_id FROM admitted_trips
), reach(station_id, other) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT station_id, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT station_id, min(other) AS component_id, count(*) AS component_size
FROM reach
GROUP BY station_id
