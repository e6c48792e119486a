-- uses: stg_station
WITH located AS (
    SELECT station_id AS id, [
        cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
        sin(radians(lat))
    ] AS point
    FROM stg_station
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), distances AS (
    SELECT a.id AS station_id, b.id AS neighbour_id,
        2 * 6371 * asin(least(list_distance(a.point, b.point) / 2, 1)) AS distance_km
    FROM located a JOIN located b ON a.id <> b.id
)
SELECT station_id, (row_number() OVER (
    PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id
))::INT AS neighbour_rank, neighbour_id, distance_km
FROM distances
QUALIFY neighbour_rank <= 3
