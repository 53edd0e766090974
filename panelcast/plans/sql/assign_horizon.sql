WITH paths AS (
    SELECT * REPLACE ([CASE WHEN NOT isnan(yhat) THEN yhat END FOR yhat IN yhats] AS yhats)
    FROM forecast_paths WHERE len(yhats) > 0
    QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY path_id) = 1
)
SELECT store, dept, week_date, path_id,
    (row_number() OVER (PARTITION BY store, dept ORDER BY week_date))::INTEGER AS position_step,
    CASE WHEN week_date > last_date AND isodow(week_date) = isodow(last_date)
        THEN ((week_date - last_date) // 7)::INTEGER END AS date_step,
    yhats[(position_step - 1) % len(yhats) + 1] AS by_position,
    yhats[(date_step - 1) % len(yhats) + 1] AS by_date
FROM (SELECT DISTINCT store, dept, week_date FROM forecast_requests) LEFT JOIN paths USING (store, dept)
