-- The median and interquartile range of training sales.
SELECT median(weekly_sales) AS center,
    CASE WHEN count(*) > 0 THEN
        coalesce(nullif(quantile_cont(weekly_sales, 0.75) - quantile_cont(weekly_sales, 0.25), 0), 1)
    END AS spread
FROM ${observations} WHERE week_date < DATE '2012-01-01'
