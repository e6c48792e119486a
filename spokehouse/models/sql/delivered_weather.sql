-- The cleansed weather and its next delivery.
WITH both_tables AS (
    SELECT *, false AS is_delta FROM weather_clean
    UNION ALL
    SELECT *, true FROM weather_delta
)
SELECT *,
    timezone('Pacific/Auckland', timezone('UTC', load_ts)) AS load_nz,
    lower(concat(weather_main, '/', weather_desc)) AS wording,
    CASE
        WHEN contains(wording, 'rain') OR contains(lower(weather_desc), 'drizzle') THEN 'Rain'
        WHEN contains(wording, 'snow') THEN 'Snow'
        WHEN contains(wording, 'cloud') THEN 'Clouds'
        ELSE 'Clear'
    END AS weather_condition,
    list_position(['Rain', 'Snow', 'Clouds', 'Clear'], weather_condition) AS severity
FROM both_tables
