-- uses: dim_station
SELECT station_sk, station_id, station_name, lat, lon, src_load_ts_utc FROM dim_station
