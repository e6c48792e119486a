-- uses: stg_trips, stg_trips_daily_weather, calendar_days, dim_city, dim_station
-- uses: fact_trip, fact_trips_daily
SELECT * FROM (VALUES
    ('stg_trips', 'stage', 'view', (SELECT count(*) FROM stg_trips)),
    ('stg_weather', 'stage', 'view', (SELECT count(*) FROM stg_weather)),
    ('stg_station', 'stage', 'view', (SELECT count(*) FROM stg_station)),
    ('stg_trips_daily', 'stage', 'view', (SELECT count(*) FROM stg_trips_daily)),
    ('stg_trips_daily_weather', 'stage', 'view', (SELECT count(*) FROM stg_trips_daily_weather)),
    ('stg_date', 'stage', 'incremental', (SELECT count(*) FROM calendar_days)),
    ('dim_date', 'mart', 'table', (SELECT count(*) FROM calendar_days)),
    ('dim_city', 'mart', 'table', (SELECT count(*) FROM dim_city)),
    ('dim_station', 'mart', 'table', (SELECT count(*) FROM dim_station)),
    ('dim_user_type', 'mart', 'table', (SELECT count(*) FROM dim_user_type)),
    ('dim_weather', 'mart', 'table', (SELECT count(*) FROM dim_weather)),
    ('fact_trip', 'mart', 'table', (SELECT count(*) FROM fact_trip)),
    ('fact_trips_daily', 'mart', 'table', (SELECT count(*) FROM fact_trips_daily))
) AS models(model, layer, "materialized", row_count)
