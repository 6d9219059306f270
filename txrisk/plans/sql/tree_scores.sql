-- The trees' probability for each row of `inputs` under each of `models`.
SELECT model_id, id, 1 / (1 + exp(-2 * sum(leaf_output ORDER BY tree_no))) AS fraud_probability,
       (fraud_probability > 0.5)::INTEGER AS predicted_fraud
FROM ${tree_paths}
WHERE leaf_output IS NOT NULL
GROUP BY model_id, id
