-- The leaf of each of the latest blend's trees for each row of a table named requested, which holds tree features.
WITH RECURSIVE model AS (
    SELECT * FROM model_registry WHERE model_name = 'tree_ensemble' ORDER BY model_version DESC LIMIT 1
),
nodes AS (SELECT unnest(nodes, recursive := true) FROM model),
numbers AS (
    SELECT request_id, feature, coalesce(cell, fill_value) AS cell
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id, week_date, store_type))::DOUBLE FROM requested)
        UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
    JOIN (SELECT unnest(fills, recursive := true) FROM model) USING (feature)
    UNION ALL SELECT request_id, 'store_type=' || coalesce(store_type, 'missing'), 1 FROM requested
),
walk(request_id, member_name, tree_no, node_no) AS (
    SELECT request_id, root.member_name, root.tree_no, 1::BIGINT
    FROM (SELECT request_id, unnest((SELECT list(nodes) FROM nodes WHERE node_no = 1)) AS root FROM requested)
    UNION ALL
    SELECT request_id, member_name, tree_no, 2 * node_no + (coalesce(cell, 0) > threshold)::INTEGER
    FROM walk JOIN nodes USING (member_name, tree_no, node_no) LEFT JOIN numbers USING (request_id, feature)
    WHERE feature IS NOT NULL
)
SELECT request_id, model_version, member_name, weight, base_value, tree_no, leaf_value
FROM walk JOIN nodes USING (member_name, tree_no, node_no)
JOIN (SELECT model_version, unnest(members, recursive := true) FROM model) USING (member_name)
WHERE feature IS NULL
