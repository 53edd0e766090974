SELECT count(DISTINCT (store, dept)) AS n_series,
    n_series - count(DISTINCT (store, dept)) FILTER (is_train) AS n_new_series,
    count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_valid,
    count(*) FILTER (NOT is_observed) AS n_filled, count(DISTINCT week_date) FILTER (NOT is_train) AS horizon,
    (SELECT count(*) FROM ${observed_validation}) AS n_observed_valid
FROM ${weekly_panel}
