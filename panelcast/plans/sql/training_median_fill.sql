SELECT store, dept, week_date,
    coalesce(f.cpi, median(f.cpi) FILTER (week_date < DATE '2012-01-01') OVER ()) AS cpi,
    coalesce(f.unemployment, median(f.unemployment) FILTER (week_date < DATE '2012-01-01') OVER ()) AS unemployment,
    f.cpi IS NULL AS cpi_missing, f.unemployment IS NULL AS unemployment_missing
FROM ${observations} LEFT JOIN (SELECT DISTINCT * FROM store_features) f USING (store, week_date)
