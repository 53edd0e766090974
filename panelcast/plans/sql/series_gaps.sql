SELECT store, dept, week_date + 7 AS gap_start, next_date - 7 AS gap_end,
    ((next_date - week_date) // 7 - 1)::INTEGER AS n_weeks,
    week_date < DATE '2012-01-01' AND next_date >= DATE '2012-01-01' AS crosses_cutoff
FROM (
    SELECT *, lead(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) AS next_date
    FROM ${weekly_panel} WHERE is_observed
)
WHERE next_date - week_date > 7
