SELECT transaction_id, user_id, event_time, amount, tx_count_user_1h, avg_amount_user_24h,
       amount_vs_user_avg_24h
FROM ${build_feature_table}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND tx_count_user_1h > 3
