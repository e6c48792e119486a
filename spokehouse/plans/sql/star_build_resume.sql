-- uses: star_build, run_clock
SELECT model, if(model LIKE 'fact%', 'built', 'kept') AS status, row_count,
    if(row_count > 0, run_utc + to_days((status = 'built')::INT), NULL) AS loaded_at
FROM star_build, run_clock
WHERE layer = 'mart'
