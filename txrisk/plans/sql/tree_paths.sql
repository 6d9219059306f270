-- Every node that a row of `inputs` visits in the trees of `models`, and the step that led there.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT model_id, tree_no, tree.tree_weight, unnest(tree.nodes, recursive := true)
    FROM (
        SELECT model_id, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM models
    )
), standardised AS MATERIALIZED ${scaled_inputs},
visits AS (
    SELECT id, nodes.*, NULL::VARCHAR AS credited_feature, 0::DOUBLE AS credit
    FROM inputs, nodes
    WHERE node_no = 0
    UNION ALL
    SELECT parent.id, child.*, parent.feature,
           child.tree_weight * (child.node_value - parent.node_value)
    FROM (
        SELECT *, if(z <= threshold, left_no, right_no) AS next_no
        FROM visits JOIN standardised USING (model_id, id, feature)
    ) AS parent
    JOIN nodes AS child
      ON child.model_id = parent.model_id AND child.tree_no = parent.tree_no
     AND child.node_no = parent.next_no
)
SELECT model_id, id, tree_no, credited_feature, credit,
       CASE WHEN feature IS NULL THEN tree_weight * node_value END AS leaf_output
FROM visits
