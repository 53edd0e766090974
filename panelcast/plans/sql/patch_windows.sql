WITH sized AS (
    SELECT *, seen[-104:] AS inputs, list_avg(inputs) AS center,
        if(list_min(inputs) = list_max(inputs), 1, list_stddev_pop(inputs)) AS spread
    FROM ${window_origins} WHERE len(seen) >= 104
)
SELECT store, dept, origin, center, spread,
    [
        [(inputs[least(place, 104)] - center) / spread FOR place IN range(start, start + 8)]
        FOR start IN generate_series(1, 101, 4)
    ] AS patches,
    [(y - center) / spread FOR y IN targets] AS targets
FROM sized
