WITH filled AS (
    SELECT store, dept, week_date, weekly_sales, o.is_holiday::INTEGER AS is_holiday, store_type, store_size,
        temperature, fuel_price, coalesce(cpi, median(cpi) OVER ()) AS cpi,
        coalesce(unemployment, median(unemployment) OVER ()) AS unemployment,
        coalesce(COLUMNS('markdown[1-5]'), 0) AS '\0'
    FROM ${observations} o LEFT JOIN stores USING (store)
    LEFT JOIN (SELECT DISTINCT * FROM store_features) USING (store, week_date)
)
SELECT * FROM (
    SELECT *, (markdown1 + markdown2 + markdown3 + markdown4 + markdown5 > 0)::INTEGER AS has_markdown FROM filled
) JOIN ${calendar} USING (week_date)
