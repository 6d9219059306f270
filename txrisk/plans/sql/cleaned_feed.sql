-- Each live payment once, with a finite amount and its event time.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
       transaction_id NOT IN (SELECT transaction_id FROM payments) AS is_new,
       coalesce(abs(event_time * 1000000 - epoch_us(arrived_at)) <= 86400000000, false) AS is_timely
FROM (SELECT DISTINCT * FROM incoming_payments) LEFT JOIN ${event_times} USING (tx_timestamp)
