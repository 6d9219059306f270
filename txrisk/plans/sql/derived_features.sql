-- All features of the relation `subjects`; the profile leaves out its new payments.
WITH profiled AS (
    FROM ${trailing_windows}
    LEFT JOIN (
        SELECT merchant_id, count(*) AS tx_count_merchant, avg(is_fraud) AS merchant_fraud_rate,
               avg(amount) AS merchant_avg_amount
        FROM subjects WHERE NOT is_new GROUP BY merchant_id
    ) USING (merchant_id)
)
FROM ${ratios_and_flags}
