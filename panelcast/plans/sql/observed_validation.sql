SELECT store || '_' || dept AS unique_id, store, dept, week_date, weekly_sales AS y, is_holiday,
    if(is_holiday, 5, 1) AS sample_weight,
    min(week_date) OVER (PARTITION BY store, dept) < DATE '2012-01-01' AS has_history
FROM ${observations} QUALIFY week_date >= DATE '2012-01-01'
