WITH lines AS (
    SELECT store, dept, count(*) AS n, max(week_date) AS last_date,
        regr_intercept(y, t) AS intercept, regr_slope(y, t) AS slope,
        unnest(generate_series(1, 43))::INTEGER AS step
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY week_date) - 1 AS t
        FROM ${weekly_panel} WHERE is_train
    )
    GROUP BY store, dept HAVING n >= 60
)
SELECT store, dept, step, last_date + 7 * step AS week_date, intercept, slope,
    greatest(intercept + slope * (n - 1 + step), 0) AS yhat
FROM lines
