SELECT store, dept, min(week_date) AS first_date, max(week_date) AS last_date,
    list(y ORDER BY week_date) AS history
FROM ${weekly_panel} WHERE is_train GROUP BY store, dept
