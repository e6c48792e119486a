-- uses: source_rows
SELECT source_name, row_hash, copies, count(*) FILTER (dup_rank = 1) AS first_copies,
    count(*) FILTER (dup_count IS DISTINCT FROM copies) AS wrong_counts,
    count(*) FILTER ((is_duplicate = (dup_rank > 1)) IS NOT TRUE) AS wrong_flags
FROM (SELECT *, count(*) OVER (PARTITION BY source_name, row_hash) AS copies FROM source_rows)
WHERE row_hash IS NOT NULL
GROUP BY ALL
HAVING first_copies <> 1 OR wrong_counts > 0 OR wrong_flags > 0
