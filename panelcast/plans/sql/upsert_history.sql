SELECT store, dept, week_date, merged.weekly_sales, merged.is_holiday, update_id,
    CASE WHEN exported.is_holiday IS NULL THEN 'inserted'
        WHEN exported.weekly_sales IS DISTINCT FROM merged.weekly_sales
            OR exported.is_holiday <> merged.is_holiday THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ${stream_history_upsert} merged
LEFT JOIN (SELECT DISTINCT * FROM sales_history) exported USING (store, dept, week_date)
