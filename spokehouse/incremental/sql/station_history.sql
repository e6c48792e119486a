-- uses: station_sightings
WITH states AS (
    SELECT station_id, load_ts, max(station_name) AS station_name, max(lat) AS lat, max(lon) AS lon
    FROM station_sightings
    WHERE NOT is_delta AND load_ts IS NOT NULL
    GROUP BY station_id, load_ts
), changes AS (
    SELECT * FROM states
    QUALIFY (station_name, lat, lon) IS DISTINCT FROM
        lag((station_name, lat, lon)) OVER (PARTITION BY station_id ORDER BY load_ts)
)
SELECT station_id, (row_number() OVER versions)::INT AS version, station_name, lat, lon,
    load_ts AS valid_from, lead(load_ts) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY station_id ORDER BY load_ts)
