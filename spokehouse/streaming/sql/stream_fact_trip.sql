-- uses: fact_trip
SELECT * EXCLUDE (fact_load_ts_utc, fact_load_ts_nz) FROM fact_trip
