-- The default run time, on the UTC and the New Zealand clock.
SELECT TIMESTAMP '2024-01-01 00:00:00' AS run_utc, TIMESTAMP '2024-01-01 13:00:00' AS run_nz
