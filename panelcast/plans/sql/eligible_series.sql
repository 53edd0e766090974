SELECT store, dept, n_train, count(*) AS n_valid, n_train >= 90 AS sarima_eligible
FROM ${series_stats} JOIN ${observed_validation} USING (store, dept)
WHERE n_train >= 60 GROUP BY store, dept, n_train
