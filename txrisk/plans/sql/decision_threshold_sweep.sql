SELECT threshold_percent::INTEGER AS threshold_percent,
       count(*) FILTER (flagged AND is_fraud = 1) AS true_positives,
       count(*) FILTER (flagged AND is_fraud = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND is_fraud = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND is_fraud = 0) AS true_negatives,
       coalesce(sum(amount) FILTER (flagged AND is_fraud = 1 AND amount > 0), 0) AS stopped_amount,
       coalesce(sum(amount) FILTER (flagged AND is_fraud = 0 AND amount > 0), 0) AS blocked_amount
FROM (
    SELECT *, fraud_probability > threshold_percent / 100 AS flagged
    FROM range(1, 100) AS thresholds (threshold_percent) LEFT JOIN ${decided_history} ON true
)
GROUP BY threshold_percent
