SELECT * FROM trips_clean UNION ALL BY NAME SELECT * FROM trips_delta
