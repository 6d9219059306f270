SELECT transaction_id, user_id,
       count(*) OVER (by_user RANGE 600 PRECEDING) AS tx_count_10m,
       count(*) OVER (by_user RANGE 86400 PRECEDING) AS tx_count_24h,
       count(*) OVER (by_user RANGE 604800 PRECEDING) AS tx_count_7d,
       sum(amount) OVER (by_user RANGE 86400 PRECEDING) AS amount_sum_24h,
       max(amount) OVER (by_user RANGE 604800 PRECEDING) AS amount_max_7d,
       count(DISTINCT merchant_id) OVER (by_user RANGE 86400 PRECEDING) AS merchant_count_24h
FROM ${cleaned_history}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time)
