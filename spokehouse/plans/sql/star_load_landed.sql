-- uses: loaded.fact_trips_daily, loaded.fact_trip
SELECT * EXCLUDE (src_load_ts_nz, fact_load_ts_utc, fact_load_ts_nz), (
    SELECT count(*) FROM loaded_fact_trip t WHERE t.trip_date IS NOT DISTINCT FROM d.trip_date
) AS fact_trip_rows
FROM loaded_fact_trips_daily d
