SELECT store || '_' || dept AS unique_id, store, dept, week_date, y,
    row_number() OVER (ORDER BY unique_id, week_date) AS text_position,
    row_number() OVER (ORDER BY store, dept, week_date) AS numeric_position
FROM ${weekly_panel}
