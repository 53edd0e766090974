WITH measured AS (
    SELECT store, dept, week_date, is_holiday, temperature, fuel_price, cpi, unemployment, COLUMNS('markdown')
    FROM ${enrich_panel}
)
SELECT store || '_' || dept AS unique_id, store, dept, week_date, y, coalesce(is_holiday, 0) AS is_holiday,
    cal_year, cal_month, iso_week, cal_day, month_sin, month_cos, week_sin, week_cos,
    coalesce(
        last_value(COLUMNS('temperature|fuel_price|cpi|unemployment|.*markdown.*') IGNORE NULLS) OVER earlier,
        last_value(COLUMNS('temperature|fuel_price|cpi|unemployment|.*markdown.*') IGNORE NULLS) OVER later
    ) AS '\0',
    is_observed, is_train
FROM ${weekly_panel} LEFT JOIN measured USING (store, dept, week_date) JOIN ${calendar} USING (week_date)
WINDOW earlier AS (PARTITION BY store, dept ORDER BY week_date),
    later AS (PARTITION BY store, dept ORDER BY week_date DESC)
