SELECT merchant_id, count(*) AS tx_count_merchant,
       avg(coalesce(verdict, is_fraud)) AS merchant_fraud_rate, avg(amount) AS merchant_avg_amount,
       bool_and(is_new)::INTEGER AS is_new
FROM ${all_payments} LEFT JOIN ${winning_verdicts} USING (transaction_id)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
