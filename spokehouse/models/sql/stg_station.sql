-- uses: station_sightings, run_clock
WITH marked AS (
    SELECT *, load_ts = max(load_ts) OVER (PARTITION BY station_id) AS is_latest
    FROM station_sightings
    WHERE NOT is_delta
)
SELECT station_id,
    max(station_name) FILTER (is_latest) AS station_name,
    max(lat) FILTER (is_latest) AS lat,
    max(lon) FILTER (is_latest) AS lon,
    max(load_ts) AS src_load_ts_utc,
    timezone('Pacific/Auckland', timezone('UTC', max(load_ts))) AS src_load_ts_nz,
    run_utc AS stg_load_ts_utc, run_nz AS stg_load_ts_nz
FROM marked, run_clock
GROUP BY station_id, run_utc, run_nz
