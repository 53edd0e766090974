-- The distinct sales rows that hold a figure.
SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL
