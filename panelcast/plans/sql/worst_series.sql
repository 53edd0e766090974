WITH series AS (
    SELECT forecaster, store, dept, count(*) AS n_rows, sum(row_weight * abs(y - yhat)) AS weighted_error
    FROM ${forecast_pairs} GROUP BY forecaster, store, dept
)
SELECT forecaster,
    (row_number() OVER (PARTITION BY forecaster ORDER BY round(weighted_error, 5) DESC, store, dept))::INTEGER
        AS place,
    store, dept, n_rows, weighted_error,
    weighted_error / nullif(sum(weighted_error) OVER (PARTITION BY forecaster), 0) AS error_share
FROM series QUALIFY place <= 20
