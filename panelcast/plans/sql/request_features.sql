WITH timeline AS (
    SELECT * FROM forecast_requests
    QUALIFY row_number() OVER (PARTITION BY store, dept, week_date ORDER BY request_id) = 1
    UNION ALL SELECT NULL, store, dept, week_date, is_holiday FROM ${observations}
)
SELECT request_id, store, dept, week_date, temperature,
    coalesce(fuel_price - lag(fuel_price) OVER series, 0) AS fuel_price_delta,
    coalesce(cpi - lag(cpi) OVER series, 0) AS cpi_delta,
    coalesce(unemployment - lag(unemployment) OVER series, 0) AS unemployment_delta,
    markdown1, markdown2, markdown3, markdown4, markdown5, store_size, week(week_date)::INTEGER AS iso_week,
    (strftime(week_date, '%m-%d') BETWEEN '11-23' AND '11-29')::INTEGER AS is_black_friday,
    (week(week_date) = 51)::INTEGER AS pre_christmas, is_holiday::INTEGER AS is_holiday, store_type
FROM timeline LEFT JOIN stores USING (store)
LEFT JOIN (SELECT DISTINCT * FROM store_features) USING (store, week_date, is_holiday)
WINDOW series AS (PARTITION BY store, dept ORDER BY week_date, request_id NULLS FIRST)
QUALIFY request_id IS NOT NULL
