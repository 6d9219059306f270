WITH models AS ${newest_model},
subjects AS (FROM ${all_payments} WHERE NOT is_new OR is_timely),
featured AS (SELECT transaction_id AS id, * FROM ${derived_features} WHERE is_new),
inputs AS ${feature_vectors}
SELECT transaction_id, tx_count_user_1h, tx_count_merchant_1h, fraud_probability, predicted_fraud
FROM inputs JOIN ${tree_scores} USING (id)
