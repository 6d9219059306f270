SELECT transaction_id, merchant_id, prior_count, prior_fraud_rate, prior_avg_amount
FROM payments
LEFT JOIN (
    SELECT transaction_id, count(*) OVER earlier AS prior_count,
           avg(is_fraud) OVER earlier AS prior_fraud_rate,
           avg(amount) OVER earlier AS prior_avg_amount
    FROM ${cleaned_history}
    WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY merchant_id ORDER BY event_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) USING (transaction_id)
