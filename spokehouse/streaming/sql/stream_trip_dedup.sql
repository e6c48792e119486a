-- uses: delivered_trips
SELECT DISTINCT bike_id, row_num, start_time, stop_time, start_station_id, end_station_id, row_hash
FROM delivered_trips
WHERE is_valid
