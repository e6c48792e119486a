-- uses: admitted_trips, valid_reports
WITH means AS (
    SELECT weather_date, measure, avg(reading) AS x
    FROM valid_reports
    UNPIVOT (reading FOR measure IN (temp_k, humidity_pct, cloud_pct, wind_speed))
    GROUP BY weather_date, measure
), fits AS (
    SELECT measure, isodow(trip_date) > 5 AS is_weekend, count(*) AS day_count,
        count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined,
        corr(y, x) AS r, regr_slope(y, x) AS b
    FROM means JOIN (SELECT trip_date, count(*) AS y FROM admitted_trips GROUP BY trip_date)
        ON trip_date = weather_date
    GROUP BY measure, is_weekend
)
SELECT measure, is_weekend, day_count,
    if(is_defined, r, NULL) AS correlation, if(is_defined, b, NULL) AS slope
FROM fits
