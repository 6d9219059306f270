WITH subjects AS (FROM ${cleaned_feed} WHERE is_timely AND user_id IS NOT NULL)
SELECT transaction_id, user_id, event_time, tx_count_user_1h, avg_amount_user_24h,
       (tx_count_user_1h > 3)::INTEGER AS repeat_user_fast
FROM ${trailing_windows}
