-- uses: weather_members
SELECT * EXCLUDE (is_delta, src_load_ts_nz), CASE
    WHEN NOT is_delta THEN 'kept'
    WHEN count(*) OVER (PARTITION BY weather_sk) = 1 THEN 'inserted'
    ELSE 'updated'
END AS action
FROM weather_members
QUALIFY row_number() OVER (
    PARTITION BY weather_sk ORDER BY src_load_ts_utc DESC NULLS LAST, is_delta
) = 1
