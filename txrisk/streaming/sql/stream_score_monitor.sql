SELECT date_trunc('hour', received_at) AS hour_start, caller, count(*) AS request_count,
       count(*) FILTER (NOT is_accepted) AS rejected_count,
       count(*) FILTER (predicted_fraud = 1) AS flagged_count,
       avg(fraud_probability) AS mean_probability
FROM ${checked_requests} LEFT JOIN ${score_requests_lenient} USING (request_id)
GROUP BY ALL
