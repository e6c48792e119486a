-- uses: admitted_trips, station_history
SELECT bike_id, row_num, start_time, load_ts,
    start_station_id, a.version AS start_version, a.station_name AS start_station_name,
    a.lat AS start_lat, a.lon AS start_lon,
    end_station_id, b.version AS end_version, b.station_name AS end_station_name,
    b.lat AS end_lat, b.lon AS end_lon
FROM admitted_trips
LEFT JOIN station_history a ON a.station_id = start_station_id
    AND a.valid_from <= load_ts AND load_ts < ifnull(a.valid_to, 'infinity')
LEFT JOIN station_history b ON b.station_id = end_station_id
    AND b.valid_from <= load_ts AND load_ts < ifnull(b.valid_to, 'infinity')
