-- The history with finite amounts and its event time.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
FROM payments LEFT JOIN ${event_times} USING (tx_timestamp)
