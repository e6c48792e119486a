-- uses: admitted_trips, valid_reports, stg_station, dim_city
WITH cities AS (
    SELECT DISTINCT ON (city_id) city_id, city_lat AS y, city_lon AS x
    FROM dim_city SEMI JOIN valid_reports USING (city_id)
    WHERE abs(city_lat) <= 90 AND abs(city_lon) <= 180
    ORDER BY src_load_ts_utc DESC NULLS LAST, city_lat DESC, city_lon DESC
), nearest AS (
    SELECT DISTINCT ON (station_id) station_id, city_id AS city,
        2 * 6371 * asin(sqrt(least(1, sin(radians(y - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(y)) * sin(radians(x - lon) / 2) ** 2))) AS km
    FROM stg_station, cities
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    ORDER BY round(km, 6), city_id
), days AS (
    SELECT start_station_id AS station_id, trip_date, count(*) AS departures
    FROM admitted_trips
    WHERE start_station_id IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY ALL
), reports AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, weather_date, severity) AS alike
    FROM valid_reports
)
SELECT station_id, trip_date, departures, ifnull(city, -1) AS city_id,
    sha256(ifnull(city, -1)::VARCHAR) AS city_sk, km AS distance_km, count(alike) AS report_count,
    ifnull(first(weather_condition ORDER BY alike DESC, severity), 'Unknown') AS weather_condition,
    avg(temp_k) AS avg_temp_k, avg(humidity_pct) AS avg_humidity_pct,
    avg(cloud_pct) AS avg_cloud_pct, avg(wind_speed) AS avg_wind_speed
FROM days LEFT JOIN nearest USING (station_id)
LEFT JOIN reports ON reports.city_id = city AND weather_date = trip_date
GROUP BY station_id, trip_date, departures, city, km
