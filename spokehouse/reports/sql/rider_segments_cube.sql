-- uses: admitted_trips
WITH riders AS (
    SELECT member AS user_type, gender, tripduration_seconds, year(trip_date) - birth_year AS age,
        if(age BETWEEN 0 AND 99, age // 10 * 10, NULL)::INT AS age_band
    FROM admitted_trips
)
SELECT grouping(user_type, gender, age_band)::INT AS rolled_up, user_type, gender, age_band,
    count(*) AS trip_count, avg(tripduration_seconds) AS avg_duration_sec
FROM riders
GROUP BY CUBE (user_type, gender, age_band)
HAVING count(*) > 0
