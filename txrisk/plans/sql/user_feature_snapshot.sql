WITH subjects AS (FROM ${all_payments} WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, event_time AS last_event_time, transaction_id AS last_transaction_id,
       count(*) OVER (PARTITION BY user_id) AS payment_count, tx_count_user_1h, avg_amount_user_24h
FROM ${trailing_windows}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, transaction_id DESC) = 1
