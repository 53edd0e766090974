SELECT forecaster, week_date, count(*) AS n_rows, sum(row_weight * abs(y - yhat)) / sum(row_weight) AS wmae,
    sum(sum(row_weight * abs(y - yhat))) OVER so_far / sum(sum(row_weight)) OVER so_far AS running_wmae
FROM ${forecast_pairs} GROUP BY forecaster, week_date
WINDOW so_far AS (PARTITION BY forecaster ORDER BY week_date)
