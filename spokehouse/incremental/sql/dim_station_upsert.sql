-- uses: station_sightings, stg_station
WITH marked AS (
    SELECT *, load_ts = max(load_ts) OVER (PARTITION BY station_id) AS is_latest
    FROM station_sightings
), merged AS (
    SELECT sha256(station_id::VARCHAR) AS station_sk, station_id,
        max(station_name) FILTER (is_latest) AS station_name,
        max(lat) FILTER (is_latest) AS lat, max(lon) FILTER (is_latest) AS lon,
        max(load_ts) AS src_load_ts_utc
    FROM marked
    GROUP BY station_id
)
SELECT m.*, CASE
    WHEN s.station_id IS NULL THEN 'inserted'
    WHEN (m.station_name, m.lat, m.lon) IS DISTINCT FROM (s.station_name, s.lat, s.lon)
        THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM merged m LEFT JOIN stg_station s ON s.station_id = m.station_id
