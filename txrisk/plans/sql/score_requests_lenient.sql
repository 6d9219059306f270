WITH models AS ${newest_model},
inputs AS (FROM ${checked_requests} WHERE is_accepted)
SELECT request_id, len(absent_names)::INTEGER AS defaulted_count, fraud_probability, predicted_fraud
FROM inputs JOIN ${tree_scores} USING (id)
