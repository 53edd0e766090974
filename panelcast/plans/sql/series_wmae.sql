SELECT forecaster, store, dept, count(*) AS n_rows, count(*) FILTER (yhat IS NULL OR isnan(yhat)) AS n_missing,
    sum(if(is_holiday, 5, 1))::BIGINT AS total_weight,
    CASE WHEN n_missing = 0 THEN sum(if(is_holiday, 5, 1) * abs(weekly_sales - yhat)) / total_weight END AS wmae
FROM ${observations} JOIN (SELECT DISTINCT * FROM outside_forecasts) USING (store, dept, week_date)
WHERE week_date >= DATE '2012-01-01' GROUP BY forecaster, store, dept
