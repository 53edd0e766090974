-- Per series, every Friday from its first to its last observed one; a missing week sells 0.
WITH fridays AS (SELECT * FROM ${observations} WHERE isodow(week_date) = 5),
grid AS (
    SELECT store, dept, unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY))::DATE AS week_date
    FROM fridays GROUP BY store, dept
)
SELECT store, dept, week_date, coalesce(weekly_sales, 0) AS y, weekly_sales IS NOT NULL AS is_observed,
    week_date < DATE '2012-01-01' AS is_train
FROM grid LEFT JOIN fridays USING (store, dept, week_date)
