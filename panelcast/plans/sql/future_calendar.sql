WITH steps AS (
    SELECT *, unnest(generate_series(1, (SELECT horizon FROM ${panel_profile})))::INTEGER AS step
    FROM ${series_stats}
)
SELECT * FROM (SELECT store, dept, step, last_date + 7 * step AS week_date FROM steps)
JOIN ${calendar} USING (week_date)
