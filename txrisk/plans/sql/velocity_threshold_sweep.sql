WITH kept AS (
    SELECT * FROM ${build_feature_table} WHERE is_fraud IN (0, 1) AND event_time IS NOT NULL
), levels AS (
    SELECT 'user' AS entity_type, tx_count_user_1h AS velocity_limit, count(*) AS payments,
           sum(is_fraud) AS frauds
    FROM kept WHERE user_id IS NOT NULL GROUP BY tx_count_user_1h
    UNION ALL
    SELECT 'merchant', tx_count_merchant_1h, count(*), sum(is_fraud)
    FROM kept WHERE merchant_id IS NOT NULL GROUP BY tx_count_merchant_1h
)
SELECT entity_type, velocity_limit, coalesce(sum(payments) OVER above, 0)::BIGINT AS flagged_count,
       coalesce(sum(frauds) OVER above, 0)::BIGINT AS flagged_frauds,
       flagged_frauds / nullif(flagged_count, 0) AS flag_precision,
       flagged_frauds / nullif(sum(frauds) OVER (PARTITION BY entity_type), 0) AS flag_recall
FROM levels
WINDOW above AS (
    PARTITION BY entity_type ORDER BY velocity_limit
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
