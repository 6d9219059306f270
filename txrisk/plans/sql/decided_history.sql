-- The labelled payments with the deployed trees' decision.
WITH models AS ${newest_model},
featured AS (SELECT transaction_id AS id, * FROM ${build_feature_table} WHERE is_fraud IN (0, 1)),
inputs AS ${feature_vectors}
SELECT * FROM inputs JOIN ${tree_scores} USING (id)
