SELECT store, dept, count(*) AS n_train, count(*) FILTER (NOT is_observed) AS n_filled,
    min(week_date) AS first_date, max(week_date) AS last_date, max(y) AS max_y
FROM ${weekly_panel} WHERE is_train GROUP BY store, dept
