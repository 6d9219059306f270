SELECT arrival_date, count(*) AS scored_count,
       count(*) FILTER (predicted_fraud = 1) AS flagged_count,
       count(verdict) AS judged_count,
       count(*) FILTER (predicted_fraud = 1 AND verdict = 1) AS true_positives,
       count(*) FILTER (predicted_fraud = 1 AND verdict = 0) AS false_positives,
       count(*) FILTER (predicted_fraud = 0 AND verdict = 1) AS false_negatives,
       avg((fraud_probability - verdict) ** 2) AS brier_score
FROM ${decided_feed} LEFT JOIN ${winning_verdicts} USING (transaction_id)
GROUP BY arrival_date
