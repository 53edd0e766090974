WITH scores AS (
    SELECT model_version, cutoff, count(y) AS n_rows,
        sum(if(is_holiday, 5, 1) * abs(y - yhat)) / sum(if(is_holiday, 5, 1)) AS wmae
    FROM (SELECT model_version, unnest([DATE '2012-01-01', DATE '2012-04-01']) AS cutoff FROM ${linear_layers})
    LEFT JOIN ${linear_version_forecasts} USING (model_version, cutoff)
    GROUP BY model_version, cutoff
)
SELECT *,
    wmae IS NOT NULL AND row_number() OVER (PARTITION BY cutoff ORDER BY round(wmae, 7), model_version) = 1
        AS is_best
FROM scores
