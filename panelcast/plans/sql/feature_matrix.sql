WITH examples AS (SELECT *, coalesce(store_type, 'missing') AS category FROM ${tabular_features}),
seen AS (SELECT list(DISTINCT category ORDER BY category) AS categories FROM examples WHERE is_train),
numbers AS (
    SELECT store, dept, week_date,
        list((coalesce(cell, fill_value) - mean_value) / scale_value ORDER BY place) AS standardised
    FROM ${numeric_feature_cells} JOIN ${preprocessor_statistics} USING (feature)
    GROUP BY store, dept, week_date
)
SELECT store, dept, week_date, is_train,
    standardised || [(name = category)::DOUBLE FOR name IN categories] AS feature_values,
    weekly_sales, (1 + 4 * is_holiday)::DOUBLE AS sample_weight
FROM (SELECT *, (SELECT categories FROM seen) AS categories FROM examples)
JOIN numbers USING (store, dept, week_date)
