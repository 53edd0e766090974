SELECT store, dept, step, last_date + 7 * step AS week_date,
    least(greatest(history[n + step - 52] + history[n] - history[n - 52], 0), 2 * list_max(history)) AS yhat
FROM (SELECT *, len(history) AS n, unnest(generate_series(1, 43))::INTEGER AS step FROM ${series_arrays})
WHERE n >= 90
