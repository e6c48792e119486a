-- uses: admitted_trips
WITH routes AS (
    SELECT start_station_id AS a, end_station_id AS b, count(*) AS n,
        median(tripduration_seconds::DOUBLE) AS seconds, avg(distance_km) AS km
    FROM admitted_trips
    WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY a, b
)
SELECT r.a AS start_station_id, r.b AS end_station_id, r.n AS trip_count,
    r.n / sum(r.n) OVER (PARTITION BY r.a) AS origin_share, ifnull(back.n, 0) AS reverse_trips,
    r.seconds AS median_duration_sec, r.km AS avg_distance_km
FROM routes r LEFT JOIN routes back ON back.a = r.b AND back.b = r.a
