-- uses: calendar_days, run_clock
WITH named AS (
    SELECT date_day AS d, run_utc AS dw_load_ts, strftime(date_day, '%m-%d') AS month_day
    FROM calendar_days, run_clock
)
SELECT d AS date_day, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year_num,
    quarter(d)::INT AS quarter_num, month(d)::INT AS month_num, monthname(d) AS month_name,
    day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week_iso,
    strftime(d, '%a') AS day_name_short, dayname(d) AS day_name, week(d)::INT AS week_of_year,
    d + (1 - day_of_week_iso) AS week_start_date, d + (7 - day_of_week_iso) AS week_end_date,
    day_of_week_iso > 5 AS is_weekend,
    year_num + (month_day >= '04-01')::INT AS fiscal_year,
    (month_num + 8) % 12 + 1 AS fiscal_month_num,
    (quarter_num + 2) % 4 + 1 AS fiscal_quarter,
    month_name AS fiscal_month_name,
    day(d) = 1 AS is_month_start, day(d + 1) = 1 AS is_month_end,
    month_day IN ('01-01', '04-01', '07-01', '10-01') AS is_quarter_start,
    month_day IN ('03-31', '06-30', '09-30', '12-31') AS is_quarter_end,
    month_day = '01-01' AS is_year_start, month_day = '12-31' AS is_year_end,
    month_day = '04-01' AS is_fiscal_year_start, month_day = '03-31' AS is_fiscal_year_end,
    dw_load_ts
FROM named
