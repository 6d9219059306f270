-- The model's inputs, in the order of the feature vector.
SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INTEGER - 1 AS feature_no
FROM (
    SELECT ['tx_count_user_1h', 'amount_vs_user_avg_24h', 'avg_amount_user_24h',
            'amount_vs_merchant_avg', 'tx_count_merchant_1h', 'merchant_velocity_spike',
            'merchant_fraud_rate', 'amount_log', 'is_high_amount', 'foreign_high_amount',
            'high_amount_mobile', 'repeat_user_fast', 'merchant_risky_high_amount'] AS names
)
