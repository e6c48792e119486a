-- uses: admitted_trips
WITH timed AS MATERIALIZED (
    SELECT row_number() OVER () AS n, bike_id, row_num, start_time, stop_time
    FROM admitted_trips
    WHERE stop_time > start_time
)
SELECT a.bike_id, a.row_num, a.start_time, a.stop_time, count(*) AS overlap_count
FROM timed a JOIN timed b
    ON a.bike_id = b.bike_id AND a.start_time < b.stop_time AND b.start_time < a.stop_time
WHERE a.n <> b.n
GROUP BY a.n, a.bike_id, a.row_num, a.start_time, a.stop_time
