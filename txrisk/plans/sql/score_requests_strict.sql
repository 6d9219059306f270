WITH models AS ${newest_model},
inputs AS (SELECT id, vector, false AS lenient FROM ${checked_requests} WHERE verdict = 'complete')
SELECT id AS request_id, fraud_probability, predicted_fraud FROM ${tree_scores}
