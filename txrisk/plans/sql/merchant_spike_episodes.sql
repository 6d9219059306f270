WITH spikes AS (
    SELECT *,
           event_time - lag(event_time) OVER (PARTITION BY merchant_id ORDER BY event_time) AS gap
    FROM ${build_feature_table}
    WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL AND tx_count_merchant_1h > 20
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 3600) OVER (PARTITION BY merchant_id ORDER BY event_time) AS run
    FROM spikes
)
SELECT merchant_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS spike_count, max(tx_count_merchant_1h) AS peak_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM numbered
GROUP BY merchant_id, run
