SELECT store, dept, week_date, y, step, yhat
FROM ${linear_version_forecasts} WHERE is_latest AND cutoff = DATE '2012-01-01'
