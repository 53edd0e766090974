SELECT store, dept, forecaster, count(*) FILTER (early) AS n_select,
    sum(row_weight * abs(y - yhat)) FILTER (early) / sum(row_weight) FILTER (early) AS select_wmae,
    count(*) FILTER (NOT early) AS n_test,
    sum(row_weight * abs(y - yhat)) FILTER (NOT early) / sum(row_weight) FILTER (NOT early) AS test_wmae
FROM (SELECT *, week_date < DATE '2012-04-01' AS early FROM ${forecast_pairs})
GROUP BY store, dept, forecaster HAVING n_select > 0
QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY round(select_wmae, 7), forecaster) = 1
