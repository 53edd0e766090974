WITH past AS (
    SELECT store, dept, week_date AS origin,
        list([
            temperature, fuel_price, cpi, unemployment,
            markdown1, markdown2, markdown3, markdown4, markdown5, has_markdown
        ]) OVER (PARTITION BY store, dept ORDER BY week_date ROWS 51 PRECEDING) AS weeks
    FROM ${long_panel}
)
SELECT store, dept, origin, inputs,
    [[measures[place] FOR measures IN weeks] FOR place IN generate_series(1, 10)] AS covariates,
    type_code, store_size, targets
FROM ${sliding_windows} JOIN past USING (store, dept, origin) JOIN ${series_static_features} USING (store, dept)
