SELECT transaction_id, user_id, country,
       lag(transaction_id) OVER by_user AS previous_transaction_id,
       lag(country) OVER by_user AS previous_country,
       event_time - lag(event_time) OVER by_user AS gap_seconds
FROM ${cleaned_history}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND country <> ''
WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time, transaction_id)
QUALIFY previous_country <> country AND gap_seconds <= 3600
