SELECT DISTINCT forecaster, store, dept, week_date, 2 * max_y AS cap,
    CASE WHEN NOT isnan(yhat) THEN least(greatest(yhat, 0), cap) END AS clipped
FROM outside_forecasts LEFT JOIN ${series_stats} USING (store, dept)
