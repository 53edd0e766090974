SELECT store, store IN (SELECT store FROM stores) AS known_store, count(*) AS n_rows,
    count(*) FILTER (o.is_holiday = f.is_holiday) AS n_matched,
    count(*) FILTER (o.is_holiday <> f.is_holiday) AS n_flag_differs,
    count(*) FILTER (f.is_holiday IS NULL) AS n_no_features,
    count(*) FILTER (o.is_holiday = f.is_holiday AND temperature + fuel_price + cpi + unemployment IS NULL)
        AS n_incomplete
FROM ${observations} o LEFT JOIN (SELECT DISTINCT * FROM store_features) f USING (store, week_date)
GROUP BY store
