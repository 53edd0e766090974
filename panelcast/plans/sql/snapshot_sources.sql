WITH checked(table_name, store, week_date, cells) AS (
    SELECT 'sales_history', store, week_date, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_history
    UNION ALL SELECT 'stores', store, NULL, [UNPACK(COLUMNS(*)::VARCHAR)] FROM stores
    UNION ALL SELECT 'store_features', store, week_date, [UNPACK(COLUMNS(*)::VARCHAR)] FROM store_features
)
SELECT table_name, store, count(*) AS n_rows, sum(len(cells) - list_count(cells))::BIGINT AS n_nulls,
    min(week_date) AS first_date, max(week_date) AS last_date
FROM checked GROUP BY table_name, store
