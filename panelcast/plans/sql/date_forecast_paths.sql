SELECT path_id, step, store, dept, last_date + 7 * step AS week_date,
    CASE WHEN NOT isnan(yhats[step]) THEN yhats[step] END AS yhat
FROM (SELECT *, generate_subscripts(yhats, 1)::INTEGER AS step FROM forecast_paths)
