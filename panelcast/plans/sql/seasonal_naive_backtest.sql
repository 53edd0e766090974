WITH last_year AS (
    SELECT store, dept, week_date + 364 AS week_date, greatest(y, 0) AS yhat FROM ${weekly_panel} WHERE is_train
)
SELECT store, dept, week_date, y, is_holiday, yhat,
    sum(sample_weight * abs(y - yhat)) OVER () / sum(sample_weight) FILTER (yhat IS NOT NULL) OVER () AS wmae
FROM ${observed_validation} LEFT JOIN last_year USING (store, dept, week_date)
