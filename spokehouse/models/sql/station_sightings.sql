-- uses: delivered_trips
SELECT * FROM (
    SELECT is_delta, load_ts,
        unnest([start_station_id, end_station_id]) AS station_id,
        unnest([start_station_name, end_station_name]) AS station_name,
        unnest([start_lat, end_lat]) AS lat,
        unnest([start_lng, end_lng]) AS lon
    FROM delivered_trips
    WHERE dup_rank = 1 AND is_valid
)
WHERE station_id IS NOT NULL
