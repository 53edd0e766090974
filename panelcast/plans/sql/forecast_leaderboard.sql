WITH forecasters AS (SELECT DISTINCT forecaster FROM outside_forecasts WHERE NOT isnan(yhat)),
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY store, dept, week_date) = (SELECT count(*) FROM forecasters) AS shared
    FROM ${forecast_pairs}
),
scores AS (
    SELECT forecaster, count(y) AS n_matched,
        (SELECT count(*) FROM ${observed_validation}) - count(y) AS n_unmatched,
        sum(row_weight * abs(y - yhat)) / sum(row_weight) AS wmae, count(*) FILTER (shared) AS n_shared,
        sum(row_weight * abs(y - yhat)) FILTER (shared) / sum(row_weight) FILTER (shared) AS shared_wmae
    FROM forecasters LEFT JOIN pairs USING (forecaster) GROUP BY forecaster
)
SELECT *, (row_number() OVER (ORDER BY round(shared_wmae, 7) NULLS LAST, forecaster))::INTEGER AS place FROM scores
