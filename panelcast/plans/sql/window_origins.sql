-- Every training week with all sales up to it and the 43 weeks after it.
SELECT store, dept, week_date AS origin, list(y) OVER (series ROWS UNBOUNDED PRECEDING) AS seen,
    list(y) OVER (series ROWS BETWEEN 1 FOLLOWING AND 43 FOLLOWING) AS targets
FROM ${weekly_panel} WHERE is_train
WINDOW series AS (PARTITION BY store, dept ORDER BY week_date)
QUALIFY len(targets) = 43
