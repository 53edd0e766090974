WITH cells AS (SELECT * FROM ${numeric_feature_cells} WHERE is_train),
fills AS (SELECT feature, coalesce(median(cell), 0) AS fill_value FROM cells GROUP BY feature)
SELECT feature, count(*) - count(cell) AS n_missing, fill_value, avg(filled) AS mean_value,
    if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
FROM (SELECT *, coalesce(cell, fill_value) AS filled FROM cells JOIN fills USING (feature))
GROUP BY feature, fill_value
