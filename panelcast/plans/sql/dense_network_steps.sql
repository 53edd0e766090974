-- The latest dense network's dated steps after each row of a table named histories.
WITH units AS (
    SELECT unnest(arg_max(units, model_version)) AS unit FROM model_registry WHERE model_name = 'dense_network'
),
contexts AS (
    SELECT store, dept, last_date, history[-512:] AS context, list_avg(context) AS center,
        if(list_min(context) = list_max(context), 1, list_stddev_pop(context)) AS spread,
        (SELECT list(unit ORDER BY unit.unit_no) FROM units WHERE unit.layer_name = 'hidden') AS hidden_units,
        (SELECT list(unit ORDER BY unit.unit_no) FROM units WHERE unit.layer_name = 'output') AS output_units
    FROM histories
),
padded AS (
    SELECT *, ([0::DOUBLE FOR place IN range(512)] || [(y - center) / spread FOR y IN context])[-512:] AS inputs
    FROM contexts
),
activated AS (
    SELECT *, [greatest(unit.bias + list_dot_product(unit.weights, inputs), 0) FOR unit IN hidden_units] AS hidden
    FROM padded
),
steps AS (
    SELECT store, dept, last_date, center, spread, generate_subscripts(output_units, 1)::INTEGER AS step,
        unnest([unit.bias + list_dot_product(unit.weights, hidden) FOR unit IN output_units]) AS scaled
    FROM activated
)
SELECT store, dept, step, last_date + 7 * step AS week_date, greatest(scaled * spread + center, 0) AS yhat FROM steps
