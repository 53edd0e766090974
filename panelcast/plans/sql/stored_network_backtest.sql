WITH histories AS ${series_arrays}
SELECT store, dept, step, week_date, yhat, weekly_sales AS actual
FROM ${dense_network_steps} LEFT JOIN ${observations} USING (store, dept, week_date)
