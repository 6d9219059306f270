WITH subjects AS ${cleaned_history}
SELECT tx_date, count(*) AS row_count, sum(tx_count_user_1h)::BIGINT AS user_count_sum,
       sum(tx_count_merchant_1h)::BIGINT AS merchant_count_sum,
       avg(avg_amount_user_24h) AS mean_user_avg
FROM ${trailing_windows}
GROUP BY tx_date
