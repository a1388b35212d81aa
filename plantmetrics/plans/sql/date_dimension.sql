, span AS (SELECT min(shift_date) AS lo, max(shift_date) AS hi FROM shifts)
, days AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM span WHERE lo IS NOT NULL
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       year(d) AS year, quarter(d) AS quarter, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       month(d) AS month, monthname(d) AS month_name, strftime(d, '%m-%Y') AS month_year,
       week(d) AS week_of_year, day(d) AS day_of_month, isodow(d) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend, FALSE AS is_holiday
FROM days
