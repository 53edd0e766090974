SELECT store, dept, week_date, temperature,
    coalesce(fuel_price - lag(fuel_price) OVER series, 0) AS fuel_price_delta,
    coalesce(cpi - lag(cpi) OVER series, 0) AS cpi_delta,
    coalesce(unemployment - lag(unemployment) OVER series, 0) AS unemployment_delta,
    markdown1, markdown2, markdown3, markdown4, markdown5, store_size, week(week_date)::INTEGER AS iso_week,
    (strftime(week_date, '%m-%d') BETWEEN '11-23' AND '11-29')::INTEGER AS is_black_friday,
    (week(week_date) = 51)::INTEGER AS pre_christmas, is_holiday::INTEGER AS is_holiday, store_type,
    weekly_sales, week_date < DATE '2012-01-01' AS is_train
FROM ${merge_sources} WHERE weekly_sales IS NOT NULL
WINDOW series AS (PARTITION BY store, dept ORDER BY week_date)
