SELECT store, dept, week_date, weekly_sales, is_holiday, update_id, received_at
FROM (SELECT * FROM sales_history UNION ALL BY NAME SELECT * FROM sales_updates)
QUALIFY row_number() OVER (
    PARTITION BY store, dept, week_date ORDER BY received_at DESC NULLS LAST, update_id DESC
) = 1
