WITH stored AS (
    WITH subjects AS ${cleaned_history} SELECT * FROM ${trailing_windows}
), repaired AS (
    WITH subjects AS ${all_payments}
    SELECT * FROM ${trailing_windows}
    QUALIFY bool_or(is_new) OVER (PARTITION BY user_id ORDER BY event_time RANGE 86400 PRECEDING)
         OR bool_or(is_new) OVER (PARTITION BY merchant_id ORDER BY event_time RANGE 3600 PRECEDING)
)
SELECT transaction_id, stored.tx_count_user_1h AS old_tx_count_user_1h,
       stored.avg_amount_user_24h AS old_avg_amount_user_24h,
       stored.tx_count_merchant_1h AS old_tx_count_merchant_1h,
       repaired.tx_count_user_1h, repaired.avg_amount_user_24h, repaired.tx_count_merchant_1h
FROM stored JOIN repaired USING (transaction_id)
