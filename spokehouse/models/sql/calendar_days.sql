SELECT day::DATE AS date_day, strftime(day, '%Y%m%d')::INT AS date_key
FROM generate_series(DATE '1990-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
