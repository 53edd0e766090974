WITH observed AS ${observations},
labelled AS (
    SELECT 'all' AS section, 'all' AS label, NULL AS peak, * FROM observed
    UNION ALL SELECT 'split', if(week_date < DATE '2012-01-01', 'train', 'valid'), NULL, * FROM observed
    UNION ALL SELECT 'holiday', if(is_holiday, 'holiday', 'regular'), NULL, * FROM observed
    UNION ALL SELECT 'season', strftime(week_date, '%Y-W%V'),
        CASE WHEN week(week_date) IN (46, 47, 48) THEN 'thanksgiving'
            WHEN week(week_date) IN (50, 51, 52) THEN 'christmas' END, *
    FROM observed
)
SELECT section, label, count(*) AS n_rows, avg(weekly_sales) AS mean_sales,
    min(week_date) AS first_date, max(week_date) AS last_date, peak
FROM labelled GROUP BY section, label, peak
