SELECT merchant_id, count(*) AS tx_count_merchant, avg(is_fraud) AS merchant_fraud_rate,
       avg(amount) FILTER (isfinite(amount)) AS merchant_avg_amount
FROM payments
GROUP BY merchant_id
