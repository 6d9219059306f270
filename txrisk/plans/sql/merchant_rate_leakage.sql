WITH rates (curve, transaction_id, rate) AS (
    SELECT 'whole_history', transaction_id, merchant_fraud_rate FROM ${build_feature_table}
    UNION ALL
    SELECT 'out_of_fold', transaction_id, merchant_fraud_rate FROM ${out_of_fold_merchant_profile}
    UNION ALL
    SELECT 'point_in_time', transaction_id, prior_fraud_rate FROM ${point_in_time_merchant_profile}
), ranked AS (
    SELECT curve, round(coalesce(rate, 0), 9) AS cutoff, is_fraud
    FROM rates JOIN payments USING (transaction_id)
    WHERE is_fraud IN (0, 1)
)
SELECT * RENAME (curve AS profile_kind) FROM ${curve_areas}
