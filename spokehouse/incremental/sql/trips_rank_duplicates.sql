-- uses: delivered_trips
SELECT row_hash, file_name, load_ts,
    if(row_hash IS NULL, 1, copies) AS dup_count, if(row_hash IS NULL, 1, place) AS dup_rank,
    row_hash IS NOT NULL AND place > 1 AS is_duplicate
FROM (
    SELECT *, count(*) OVER (PARTITION BY row_hash) AS copies, row_number() OVER (
        PARTITION BY row_hash ORDER BY is_delta, load_ts NULLS LAST, file_name NULLS LAST
    ) AS place
    FROM delivered_trips
)
WHERE is_delta
