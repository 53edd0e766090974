WITH requested AS (
    SELECT row_number() OVER (ORDER BY store, dept, week_date) AS request_id, *
    FROM ${tabular_features} WHERE week_date >= DATE '2012-04-01'
),
running AS (
    SELECT request_id, model_version, member_name, (row_number() OVER so_far)::INTEGER AS n_trees,
        base_value + sum(leaf_value) OVER so_far AS yhat
    FROM ${tree_leaves} WINDOW so_far AS (PARTITION BY request_id, member_name ORDER BY tree_no)
),
curves AS (
    SELECT member_name, n_trees, model_version, count(*) AS n_valid,
        weighted_avg(abs(weekly_sales - yhat), 1 + 4 * is_holiday) AS wmae
    FROM running JOIN requested USING (request_id) GROUP BY member_name, n_trees, model_version
)
SELECT member_name, n_trees, n_valid, wmae,
    row_number() OVER (PARTITION BY member_name ORDER BY round(wmae, 6), n_trees) = 1 AS is_best,
    model_version + 1 AS new_version, min(wmae) OVER (PARTITION BY member_name) AS trimmed_wmae
FROM curves
