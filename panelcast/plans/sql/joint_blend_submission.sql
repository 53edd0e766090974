WITH histories AS (
    SELECT store, dept, max(week_date) AS last_date, list(y ORDER BY week_date) AS history
    FROM ${weekly_panel} GROUP BY store, dept
)
SELECT request_id, row_id, trees.weekly_sales AS tree_yhat, yhat AS network_yhat,
    coalesce((2 * trees.weekly_sales + yhat) / 3, trees.weekly_sales) AS weekly_sales
FROM forecast_requests JOIN ${score_requests} trees USING (request_id)
LEFT JOIN ${dense_network_steps} USING (store, dept, week_date)
