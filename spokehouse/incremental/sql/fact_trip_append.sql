-- uses: delivered_trips, admitted_trips
WITH high_water AS (
    SELECT ifnull(max(load_ts), TIMESTAMP '1900-01-01') AS mark FROM admitted_trips
)
SELECT trip_date, count(*) FILTER (NOT is_delta) AS trips_before,
    count(*) FILTER (is_delta AND load_ts > mark) AS appended,
    count(*) FILTER (is_delta) - appended AS skipped,
    trips_before + appended AS trips_after
FROM delivered_trips, high_water
WHERE is_admitted
GROUP BY trip_date
