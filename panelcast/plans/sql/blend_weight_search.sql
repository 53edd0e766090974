WITH blends AS (
    SELECT alpha.y, alpha.row_weight, alpha.yhat AS alpha, beta.yhat AS beta, unnest(range(21)) AS grid_no
    FROM ${forecast_pairs} alpha JOIN ${forecast_pairs} beta USING (store, dept, week_date)
    WHERE alpha.forecaster = 'alpha' AND beta.forecaster = 'beta'
),
scores AS (
    SELECT grid_no::INTEGER AS grid_no, weight, count(y) AS n_rows,
        sum(row_weight * abs(weight * alpha + (1 - weight) * beta - y)) / sum(row_weight) AS wmae
    FROM (SELECT range AS grid_no, range / 20 AS weight FROM range(21)) LEFT JOIN blends USING (grid_no)
    GROUP BY ALL
)
SELECT *, wmae IS NOT NULL AND row_number() OVER (ORDER BY round(wmae, 7), weight) = 1 AS is_best FROM scores
