-- uses: source_rows
SELECT source_name, file_name, count(*) AS row_count,
    count(*) FILTER (dup_rank = 1) AS staged_rows,
    count(*) FILTER (dup_rank = 1 AND is_valid) AS valid_rows,
    count(*) FILTER (dup_rank = 1 AND is_valid AND may_pass) AS admitted_rows,
    min(own_date) AS first_date, max(own_date) AS last_date, max(load_ts) AS last_load_ts_utc,
    timezone('Pacific/Auckland', timezone('UTC', max(load_ts))) AS last_load_ts_nz
FROM source_rows
GROUP BY source_name, file_name
