SELECT store, dept, origin, trend, [y - trend FOR y IN inputs] AS seasonal
FROM (SELECT *, list_avg(inputs) AS trend FROM ${sliding_windows})
