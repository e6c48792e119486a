-- uses: admitted_trips
WITH edges AS (
    SELECT unnest([start_time, stop_time, start_time::DATE::TIMESTAMP]) AS t,
        unnest([1, -1, 0]) AS change
    FROM admitted_trips
    WHERE stop_time > start_time
), levels AS (
    SELECT t::DATE AS ride_date,
        count(*) FILTER (change = 1) OVER (PARTITION BY t::DATE) AS started,
        (sum(change) OVER (ORDER BY t))::BIGINT AS peak_trips, t AS peak_time
    FROM edges
)
SELECT DISTINCT ON (ride_date) * FROM levels WHERE started > 0 ORDER BY peak_trips DESC, peak_time
