WITH scale AS ${sales_scale},
model AS (SELECT * FROM ${linear_layers} WHERE is_latest),
history AS (
    SELECT *, (SELECT center FROM scale) AS center, (SELECT spread FROM scale) AS spread
    FROM ${stream_history_upsert}
),
series AS (
    SELECT store, dept, center, spread, max(week_date) FILTER (weekly_sales IS NOT NULL) AS last_date,
        coalesce(list((weekly_sales - center) / spread ORDER BY week_date) FILTER (weekly_sales IS NOT NULL), [])
            AS scaled
    FROM history GROUP BY store, dept, center, spread HAVING count(update_id) > 0
),
contexts AS (
    SELECT *, ([coalesce(scaled[1], 0) FOR place IN range(52)] || scaled)[-52:] AS context,
        list_avg(context) AS level, (SELECT seasonal FROM model) AS seasonal, (SELECT trend FROM model) AS trend
    FROM series
)
SELECT store, dept, last_date,
    [
        center + spread * (
            seasonal[step].bias + list_dot_product(seasonal[step].weights, [past - level FOR past IN context])
            + trend[step].bias + list_sum(trend[step].weights) * level
        ) FOR step IN generate_series(1, 43)
    ] AS yhats
FROM contexts
