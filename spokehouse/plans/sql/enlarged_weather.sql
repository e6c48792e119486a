SELECT * FROM weather_clean UNION ALL BY NAME SELECT * FROM weather_delta
