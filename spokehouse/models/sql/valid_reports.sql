-- uses: delivered_weather
SELECT * FROM delivered_weather WHERE dup_rank = 1 AND is_valid AND NOT is_delta
