SELECT request_id, concat_ws('_', store, dept, week_date) AS row_id, path_id,
    greatest(coalesce(yhat, 0), 0) AS weekly_sales
FROM forecast_requests LEFT JOIN ${date_forecast_paths} USING (store, dept, week_date)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY path_id) = 1
