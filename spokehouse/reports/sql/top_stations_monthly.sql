-- uses: admitted_trips, stg_station
WITH ranked AS (
    SELECT date_trunc('month', trip_date)::DATE AS m, start_station_id AS id, count(*) AS n,
        (row_number() OVER (PARTITION BY m ORDER BY n DESC, id))::INT AS place,
        n / sum(n) OVER (PARTITION BY m) AS part
    FROM admitted_trips
    WHERE m IS NOT NULL AND id IS NOT NULL
    GROUP BY m, id
)
SELECT r.m AS month_start, r.place AS station_rank, station_id, station_name, r.n AS departures,
    r.part AS month_share, earlier.place AS prior_rank
FROM ranked r
JOIN stg_station ON station_id = r.id
LEFT JOIN ranked earlier ON earlier.id = r.id AND earlier.m + INTERVAL 1 MONTH = r.m
WHERE r.place <= 10
