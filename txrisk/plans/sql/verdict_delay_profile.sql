SELECT channel, floor((epoch_us(reported_at) - event_time * 1000000) / 864e8)::BIGINT AS delay_days,
       count(*) AS verdict_count, count(*) FILTER (verdict.is_fraud = 1) AS fraud_count,
       sum(verdict_count) OVER (PARTITION BY channel ORDER BY delay_days)
           / sum(verdict_count) OVER (PARTITION BY channel) AS share_reported
FROM (SELECT DISTINCT * FROM label_updates WHERE is_fraud IN (0, 1)) AS verdict
JOIN ${all_payments} USING (transaction_id)
WHERE event_time IS NOT NULL
GROUP BY channel, delay_days
