SELECT store, received_day, count(*) AS n_updates, count(*) - count(weekly_sales) AS n_withdrawn,
    count(*) FILTER (week_date < DATE '2012-01-01') AS n_training,
    max(received_day - week_date)::INTEGER AS max_delay_days
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM sales_updates)
GROUP BY store, received_day
