WITH scale AS ${sales_scale}
SELECT store, dept, week_date, center, spread, (weekly_sales - center) / spread AS scaled,
    scaled * spread + center AS restored
FROM (SELECT *, (SELECT center FROM scale) AS center, (SELECT spread FROM scale) AS spread FROM ${observations})
