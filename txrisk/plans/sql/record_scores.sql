-- Both probabilities of every archived record under each of `models`.
WITH inputs AS ${record_vectors},
linear AS (
    SELECT model_id, id,
           1 / (1 + exp(-(lr_intercept + sum(coefficient * z ORDER BY feature)))) AS lr
    FROM ${scaled_inputs}
    JOIN (
        SELECT model_id, lr_intercept, unnest(lr_coefficients, recursive := true) FROM models
    ) USING (model_id, feature)
    GROUP BY model_id, id, lr_intercept
)
SELECT model_id, record_id, is_fraud, lr, fraud_probability AS gbt
FROM linear JOIN ${tree_scores} USING (model_id, id) JOIN inputs USING (id)
