-- The calendar covariates of every day from the first sale until two years after the last.
SELECT week_date, year(week_date)::INTEGER AS cal_year, month(week_date)::INTEGER AS cal_month,
    week(week_date)::INTEGER AS iso_week, day(week_date)::INTEGER AS cal_day,
    sin(2 * pi() * cal_month / 12) AS month_sin, cos(2 * pi() * cal_month / 12) AS month_cos,
    sin(2 * pi() * iso_week / 52) AS week_sin, cos(2 * pi() * iso_week / 52) AS week_cos
FROM (
    SELECT unnest(generate_series(min(week_date), max(week_date) + 730, INTERVAL 1 DAY))::DATE AS week_date
    FROM sales_history
)
