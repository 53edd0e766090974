WITH merged AS (SELECT store, dept, week_date, weekly_sales, is_holiday FROM ${stream_history_upsert}),
stale AS ${tabular_features},
fresh AS (WITH sales_history AS (SELECT * FROM merged) SELECT * FROM ${tabular_features})
SELECT store, dept, week_date,
    CASE WHEN stale.weekly_sales IS NULL THEN 'inserted' WHEN fresh.weekly_sales IS NULL THEN 'deleted'
        ELSE 'updated' END AS outcome,
    fresh.weekly_sales, fresh.is_holiday, fresh.fuel_price_delta, fresh.cpi_delta, fresh.unemployment_delta
FROM stale FULL JOIN fresh USING (store, dept, week_date) WHERE stale IS DISTINCT FROM fresh
