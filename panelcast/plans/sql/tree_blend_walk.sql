-- The latest tree blend's prediction for each row of a table named requested, which holds tree features.
WITH members AS (
    SELECT request_id, model_version, weight, base_value + sum(leaf_value) AS yhat
    FROM ${tree_leaves} GROUP BY request_id, model_version, member_name, weight, base_value
)
SELECT request_id, model_version, greatest(sum(weight * greatest(yhat, 0)), 0) AS weekly_sales
FROM members GROUP BY request_id, model_version
