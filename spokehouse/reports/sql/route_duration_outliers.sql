-- uses: admitted_trips
WITH judged AS (
    SELECT bike_id, row_num, start_time, start_station_id, end_station_id, tripduration_seconds,
        median(tripduration_seconds::DOUBLE) OVER route AS median_sec
    FROM admitted_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        AND tripduration_seconds IS NOT NULL
    WINDOW route AS (PARTITION BY start_station_id, end_station_id)
    QUALIFY count(*) OVER route >= 10
)
SELECT *, median(abs(tripduration_seconds - median_sec))
    OVER (PARTITION BY start_station_id, end_station_id) AS mad_sec
FROM judged
QUALIFY mad_sec > 0 AND abs(tripduration_seconds - median_sec) > 5 * mad_sec
