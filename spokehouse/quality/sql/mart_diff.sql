-- uses: mart_rows, enlarged.mart_rows
WITH alike AS (
    SELECT model, trip_date, count(*) FILTER (is_old) AS before, count(*) FILTER (NOT is_old) AS now
    FROM (SELECT *, true AS is_old FROM mart_rows UNION ALL SELECT *, false FROM enlarged_mart_rows)
    GROUP BY model, trip_date, content
    UNION ALL
    SELECT 'dim_user_type', NULL, 0, 0  -- the one dimension that can be empty
)
SELECT model, trip_date, sum(before)::BIGINT AS rows_old, sum(now)::BIGINT AS rows_new,
    sum(greatest(before - now, 0))::BIGINT AS removed,
    sum(greatest(now - before, 0))::BIGINT AS added
FROM alike
GROUP BY model, trip_date
