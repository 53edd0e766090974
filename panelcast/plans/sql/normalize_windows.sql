WITH centered AS (SELECT *, list_median(inputs) AS center FROM ${sliding_windows}),
sized AS (SELECT *, coalesce(nullif(list_median([abs(y - center) FOR y IN inputs]), 0), 1) AS spread FROM centered)
SELECT store, dept, origin, center, spread,
    [(y - center) / spread FOR y IN inputs] AS inputs, [(y - center) / spread FOR y IN targets] AS targets
FROM sized
