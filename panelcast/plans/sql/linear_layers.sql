-- Each version of the linear window model, with the units of its two layers in order.
SELECT model_version,
    list(unit ORDER BY unit.unit_no) FILTER (unit.layer_name = 'seasonal') AS seasonal,
    list(unit ORDER BY unit.unit_no) FILTER (unit.layer_name = 'trend') AS trend,
    model_version = max(model_version) OVER () AS is_latest
FROM (SELECT model_version, unnest(units) AS unit FROM model_registry WHERE model_name = 'linear_window')
GROUP BY model_version
