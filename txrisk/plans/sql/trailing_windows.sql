-- The three feature windows over the relation `subjects`.
SELECT *,
       count(*) OVER (by_user RANGE 3600 PRECEDING) AS tx_count_user_1h,
       avg(amount) OVER (by_user RANGE 86400 PRECEDING) AS avg_amount_user_24h,
       count(*) OVER (by_merchant RANGE 3600 PRECEDING) AS tx_count_merchant_1h
FROM subjects
WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time),
       by_merchant AS (PARTITION BY merchant_id ORDER BY event_time)
