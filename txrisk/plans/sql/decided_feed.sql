-- The feed's new payments with the deployed trees' decision.
WITH models AS ${newest_model},
featured AS (SELECT transaction_id AS id, * FROM ${new_payment_features}),
inputs AS ${feature_vectors}
SELECT *, arrived_at::DATE AS arrival_date FROM inputs JOIN ${tree_scores} USING (id)
