WITH drawn AS (
    SELECT store || '_' || dept AS unique_id, store, dept FROM ${eligible_series}
    ORDER BY md5('42_' || unique_id), unique_id LIMIT 30
)
SELECT unique_id, store, dept, week_date, y FROM drawn JOIN ${weekly_panel} USING (store, dept)
