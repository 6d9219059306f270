WITH weeks AS (
    SELECT merchant_id, tx_date, count(*) AS payment_count,
           (sum(count(*) FILTER (is_fraud IN (0, 1))) OVER last_week)::BIGINT AS labelled_7d,
           (sum(count(*) FILTER (is_fraud = 1)) OVER last_week)::BIGINT AS frauds_7d,
           frauds_7d / nullif(labelled_7d, 0) AS fraud_rate_7d,
           frauds_7d * 25 > labelled_7d AS risky
    FROM ${cleaned_history}
    WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY merchant_id, tx_date
    WINDOW last_week AS (PARTITION BY merchant_id ORDER BY tx_date RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT * EXCLUDE (risky),
       (risky AND NOT lag(risky, 1, false) OVER by_merchant)::INTEGER AS turned_risky
FROM weeks
WINDOW by_merchant AS (PARTITION BY merchant_id ORDER BY tx_date)
