SELECT request_id, verdict, fraud_probability, predicted_fraud
FROM ${checked_requests} LEFT JOIN ${score_requests_lenient} USING (request_id)
