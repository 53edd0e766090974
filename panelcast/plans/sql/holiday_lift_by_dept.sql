SELECT dept, count(*) FILTER (is_holiday) AS n_holiday, count(*) FILTER (NOT is_holiday) AS n_regular,
    avg(weekly_sales) FILTER (is_holiday) AS holiday_mean,
    avg(weekly_sales) FILTER (NOT is_holiday) AS regular_mean,
    CASE WHEN regular_mean > 0 THEN holiday_mean / regular_mean END AS lift
FROM ${observations} GROUP BY dept
