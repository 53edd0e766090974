SELECT * FROM (SELECT DISTINCT * FROM sales_history)
LEFT JOIN stores USING (store)
LEFT JOIN (SELECT DISTINCT * FROM store_features) USING (store, week_date, is_holiday)
