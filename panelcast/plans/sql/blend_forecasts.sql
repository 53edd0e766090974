WITH members AS (
    SELECT store, dept, week_date, max(floored) FILTER (forecaster = 'alpha') AS alpha,
        max(floored) FILTER (forecaster = 'beta') AS beta, max(floored) FILTER (forecaster = 'gamma') AS gamma
    FROM (SELECT *, CASE WHEN NOT isnan(yhat) THEN greatest(yhat, 0) END AS floored FROM outside_forecasts)
    GROUP BY store, dept, week_date
)
SELECT store, dept, week_date, 0.45 * alpha + 0.55 * beta AS pair_blend, (alpha + beta + gamma) / 3 AS even_blend
FROM members
