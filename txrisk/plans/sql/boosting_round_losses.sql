WITH models AS (FROM saved_models),
inputs AS (FROM ${record_vectors} WHERE is_fraud IN (0, 1)),
staged AS (
    SELECT *, 1 / (1 + exp(-2 * sum(leaf_output) OVER (PARTITION BY model_id, id ORDER BY tree_no)))
              AS probability
    FROM ${tree_paths}
    WHERE leaf_output IS NOT NULL
)
SELECT model_id, tree_no::INTEGER AS tree_count,
       avg(-ln(if(is_fraud = 1, probability, 1 - probability))) AS log_loss,
       count(*) FILTER ((probability > 0.5) <> (is_fraud = 1)) AS error_count
FROM staged JOIN inputs USING (id)
GROUP BY model_id, tree_no
