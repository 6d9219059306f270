WITH ranked AS (
    SELECT struct_pack(country, device_type) AS curve, round(fraud_probability, 9) AS cutoff, *
    FROM ${decided_history}
), alerts AS (
    SELECT curve, sum(predicted_fraud * is_fraud)::BIGINT AS true_positives,
           sum(predicted_fraud * (1 - is_fraud))::BIGINT AS false_positives
    FROM ranked
    GROUP BY curve
)
SELECT unnest(curve), record_count AS labelled_count, fraud_count, true_positives, false_positives,
       roc_auc, pr_auc
FROM ${curve_areas} JOIN alerts USING (curve)
