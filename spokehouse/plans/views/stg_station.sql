WITH sightings AS (
    SELECT load_ts, inline(array(
        (start_station_id AS id, start_station_name AS name, start_lat AS lat, start_lng AS lon),
        (end_station_id AS id, end_station_name AS name, end_lat AS lat, end_lng AS lon)
    ))
    FROM {trips_clean}
    WHERE dup_rank = 1 AND is_valid
), variants AS (
    SELECT id, name, lat, lon, max(load_ts) AS seen FROM sightings WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id AS station_id,
    max(if(seen IS NULL, NULL, (seen, name))).name AS station_name,
    max(if(seen IS NULL, NULL, (seen, lat))).lat AS lat,
    max(if(seen IS NULL, NULL, (seen, lon))).lon AS lon,
    max(seen) AS src_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', max(seen)) AS src_load_ts_nz,
    {run_time} AS stg_load_ts_utc,
    convert_timezone('UTC', 'Pacific/Auckland', {run_time}) AS stg_load_ts_nz
FROM variants
GROUP BY id
