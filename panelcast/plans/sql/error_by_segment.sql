WITH labelled AS (
    SELECT *, unnest(['store_type', 'holiday', 'weeks_ahead']) AS dimension,
        unnest([
            coalesce(store_type, 'missing'), if(is_holiday, 'holiday', 'regular'),
            (1 + (week_date - DATE '2012-01-01') // 7)::VARCHAR
        ]) AS segment
    FROM ${forecast_pairs} LEFT JOIN stores USING (store)
)
SELECT forecaster, dimension, segment, count(*) AS n_rows,
    sum(row_weight * abs(yhat - y)) / sum(row_weight) AS wmae, sum(row_weight * (yhat - y)) / sum(row_weight) AS bias
FROM labelled GROUP BY forecaster, dimension, segment
