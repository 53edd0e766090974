-- Validation observations beside each usable forecast for them, floored at 0.
SELECT forecaster, store, dept, week_date, is_holiday, weekly_sales AS y, greatest(yhat, 0) AS yhat,
    CASE WHEN is_holiday THEN 5 ELSE 1 END AS row_weight
FROM ${observations} JOIN (SELECT DISTINCT * FROM outside_forecasts) USING (store, dept, week_date)
WHERE week_date >= DATE '2012-01-01' AND NOT isnan(yhat)
