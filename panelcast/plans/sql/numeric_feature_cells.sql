-- The 16 numeric tree features, one row per observation and feature.
SELECT store, dept, week_date, is_train, unnest(range(16)) AS place,
    unnest([
        'store', 'dept', 'temperature', 'fuel_price_delta', 'cpi_delta', 'unemployment_delta',
        'markdown1', 'markdown2', 'markdown3', 'markdown4', 'markdown5',
        'store_size', 'iso_week', 'is_black_friday', 'pre_christmas', 'is_holiday'
    ]) AS feature,
    unnest([
        store, dept, temperature, fuel_price_delta, cpi_delta, unemployment_delta,
        markdown1, markdown2, markdown3, markdown4, markdown5,
        store_size, iso_week, is_black_friday, pre_christmas, is_holiday
    ]) AS cell
FROM ${tabular_features}
