WITH runs AS (SELECT DISTINCT * FROM trial_runs),
best AS (
    SELECT experiment_id, run_id, run_name, params, logged_score FROM runs WHERE NOT isnan(logged_score)
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY logged_score, started_at, run_id) = 1
)
SELECT * FROM (
    SELECT experiment_id, count(*) AS n_runs, count(*) FILTER (NOT isnan(logged_score)) AS n_scored
    FROM runs GROUP BY experiment_id
) LEFT JOIN best USING (experiment_id)
