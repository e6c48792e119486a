-- uses: source_rows
SELECT source_name, timezone('Pacific/Auckland', timezone('UTC', load_ts))::DATE AS load_date_nz,
    count(*) AS row_count, count(*) FILTER (days > 1) AS late_rows,
    count(DISTINCT own_date) FILTER (days > 1) AS late_dates,
    avg(days) AS avg_lag_days, max(days)::INT AS max_lag_days
FROM (SELECT *, load_ts::DATE - own_date AS days FROM source_rows)
WHERE dup_rank = 1 AND load_ts IS NOT NULL
GROUP BY ALL
