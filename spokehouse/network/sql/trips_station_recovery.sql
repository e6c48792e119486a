-- uses: admitted_trips, stg_station
WITH ends AS (
    SELECT *, (abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0)) IS TRUE AS is_usable FROM (
        SELECT bike_id, row_num, start_time, unnest(['start', 'end']) AS trip_end,
            unnest([start_station_id, end_station_id]) AS given,
            unnest([start_lat, end_lat]) AS y, unnest([start_lng, end_lng]) AS x
        FROM admitted_trips
    )
    WHERE given IS NULL
), nearest AS (
    SELECT DISTINCT ON (y, x) y, x, station_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(lat - y) / 2) ** 2
            + cos(radians(y)) * cos(radians(lat)) * sin(radians(lon - x) / 2) ** 2))) AS km
    FROM (SELECT DISTINCT y, x FROM ends WHERE is_usable), stg_station
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    ORDER BY round(km, 6), station_id
)
SELECT bike_id, row_num, start_time, trip_end,
    if(is_usable, if(km IS NULL, 'NO_STATION', 'MATCHED'), 'NO_POSITION') AS status,
    station_id, sha256(station_id::VARCHAR) AS station_sk, km AS distance_km
FROM ends LEFT JOIN (SELECT * FROM nearest WHERE round(km, 6) <= 0.2) USING (y, x)
