-- The remaining features of the relation `profiled`, which has the windows and merchant profile.
SELECT *,
       CASE WHEN amount > -1 THEN ln(amount + 1) END AS amount_log,
       amount / nullif(avg_amount_user_24h + 1, 0) AS amount_vs_user_avg_24h,
       amount / nullif(merchant_avg_amount + 1, 0) AS amount_vs_merchant_avg,
       if(amount > 3000, 1, 0) AS is_high_amount,
       if(amount > 3000 AND device_type = 'mobile', 1, 0) AS high_amount_mobile,
       if(amount > 3000 AND merchant_fraud_rate > 0.04, 1, 0) AS merchant_risky_high_amount,
       if(amount > 2500 AND country = 'OTHER', 1, 0) AS foreign_high_amount,
       if(tx_count_user_1h > 3, 1, 0) AS repeat_user_fast,
       if(tx_count_merchant_1h > 20, 1, 0) AS merchant_velocity_spike
FROM profiled
