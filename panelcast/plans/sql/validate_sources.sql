WITH keyed AS (
    SELECT 'sales_history' AS table_name, store, dept, week_date, weekly_sales FROM sales_history
    UNION ALL SELECT 'forecast_requests', store, dept, week_date, NULL FROM forecast_requests
    UNION ALL SELECT 'store_features', store, NULL, week_date, NULL FROM store_features
),
checked(table_name, check_name, fails) AS (
    SELECT table_name, 'repeated_key', row_number() OVER (PARTITION BY table_name, store, dept, week_date) > 1
    FROM keyed
    UNION ALL SELECT table_name, 'not_friday', isodow(week_date) <> 5 FROM keyed
    UNION ALL SELECT table_name, 'unknown_store', store NOT IN (SELECT store FROM stores) FROM keyed
    UNION ALL SELECT table_name, 'no_features',
        NOT EXISTS (SELECT 1 FROM store_features f WHERE f.store = keyed.store AND f.week_date = keyed.week_date)
    FROM keyed WHERE table_name <> 'store_features'
    UNION ALL SELECT 'sales_history', 'null_sales', weekly_sales IS NULL FROM sales_history
    UNION ALL SELECT 'sales_history', 'negative_sales', coalesce(weekly_sales < 0, false) FROM sales_history
    UNION ALL SELECT 'stores', 'bad_type', store_type IS NULL OR store_type NOT IN ('A', 'B', 'C') FROM stores
),
checks(table_name, check_names) AS (VALUES
    ('sales_history', ['repeated_key', 'not_friday', 'unknown_store', 'no_features', 'null_sales', 'negative_sales']),
    ('forecast_requests', ['repeated_key', 'not_friday', 'unknown_store', 'no_features']),
    ('store_features', ['repeated_key', 'not_friday', 'unknown_store']),
    ('stores', ['bad_type'])
)
SELECT table_name, check_name, count(fails) AS n_rows, count(*) FILTER (fails) AS n_bad
FROM (SELECT table_name, unnest(check_names) AS check_name FROM checks)
LEFT JOIN checked USING (table_name, check_name) GROUP BY table_name, check_name
