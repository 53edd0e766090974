-- Per cutoff and series with later observations: the scale of all earlier sales, and the series' last 52 in it.
WITH observed AS (SELECT *, unnest([DATE '2012-01-01', DATE '2012-04-01']) AS cutoff FROM ${observations}),
scales AS (
    SELECT cutoff, median(weekly_sales) AS center,
        coalesce(nullif(quantile_cont(weekly_sales, 0.75) - quantile_cont(weekly_sales, 0.25), 0), 1) AS spread
    FROM observed WHERE week_date < cutoff GROUP BY cutoff
),
series AS (
    SELECT cutoff, store, dept, center, spread,
        coalesce(list((weekly_sales - center) / spread ORDER BY week_date) FILTER (week_date < cutoff), []) AS scaled
    FROM observed LEFT JOIN scales USING (cutoff) GROUP BY ALL HAVING max(week_date) >= cutoff
)
SELECT cutoff, store, dept, center, spread, len(scaled) AS n_history,
    ([coalesce(scaled[1], 0) FOR place IN range(52)] || scaled)[-52:] AS context
FROM series
