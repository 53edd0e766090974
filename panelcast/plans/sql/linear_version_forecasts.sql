-- Every observation from each cutoff on, with the forecast of each version of the linear window model.
WITH series AS (
    SELECT *, list_avg(context) AS level,
        unnest((SELECT list(model_version) FROM ${linear_layers})) AS model_version
    FROM ${scaled_contexts}
),
steps AS (
    SELECT model_version, is_latest, generate_subscripts(seasonal, 1)::INTEGER AS step,
        unnest(seasonal) AS seasonal, unnest(trend) AS trend
    FROM ${linear_layers}
),
later AS (
    SELECT *, (row_number() OVER (PARTITION BY cutoff, model_version, store, dept ORDER BY week_date) - 1) % 43 + 1
        AS step
    FROM series JOIN ${observations} USING (store, dept) WHERE week_date >= cutoff
)
SELECT model_version, is_latest, cutoff, store, dept, week_date, weekly_sales AS y, is_holiday, steps.step,
    center + spread * (
        seasonal.bias + list_dot_product(seasonal.weights, [scaled - level FOR scaled IN context])
        + trend.bias + list_sum(trend.weights) * level
    ) AS yhat
FROM later JOIN steps USING (model_version, step)
