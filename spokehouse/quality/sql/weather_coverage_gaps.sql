-- uses: valid_reports
WITH gaps AS (
    SELECT city_id, weather_date + 1 AS gap_start,
        lead(weather_date) OVER (PARTITION BY city_id ORDER BY weather_date) - 1 AS gap_end
    FROM valid_reports
    WHERE city_id IS NOT NULL AND weather_date IS NOT NULL
    QUALIFY gap_end >= gap_start
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days, (
    SELECT count(DISTINCT weather_date)::INT FROM weather_clean w
    WHERE w.city_id = gaps.city_id AND dup_rank = 1 AND weather_date BETWEEN gap_start AND gap_end
) AS invalid_days
FROM gaps
