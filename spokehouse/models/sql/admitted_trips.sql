-- uses: delivered_trips
SELECT * FROM delivered_trips WHERE is_admitted AND NOT is_delta
