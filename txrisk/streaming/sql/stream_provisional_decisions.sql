WITH subjects AS (
    SELECT *, if(is_new, row_number() OVER (ORDER BY arrived_at, transaction_id), 0) AS turn
    FROM ${all_payments}
), profiled AS (FROM ${known_windows} LEFT JOIN ${merchant_risk_profile} USING (merchant_id)),
models AS ${newest_model},
featured AS (SELECT transaction_id AS id, * FROM ${ratios_and_flags}),
inputs AS ${feature_vectors}
SELECT transaction_id, inputs.tx_count_user_1h, inputs.avg_amount_user_24h,
       inputs.tx_count_merchant_1h,
       early.fraud_probability AS provisional_probability,
       early.predicted_fraud AS provisional_fraud,
       late.fraud_probability AS final_probability, late.predicted_fraud AS final_fraud,
       (provisional_fraud <> final_fraud)::INTEGER AS decision_changed
FROM inputs JOIN ${tree_scores} early USING (id) JOIN ${decided_feed} late USING (transaction_id)
