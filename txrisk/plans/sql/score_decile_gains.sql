WITH models AS ${newest_model},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY model_kind ORDER BY cutoff DESC, record_id) - 1) * 10
              // count(*) OVER (PARTITION BY model_kind) + 1 AS tenth
    FROM ${labelled_scores}
)
SELECT model_kind, tenth::INTEGER AS decile, count(*) AS record_count,
       sum(is_fraud)::BIGINT AS fraud_count, avg(probability) AS mean_probability,
       avg(is_fraud) AS fraud_rate,
       sum(fraud_count) OVER (PARTITION BY model_kind ORDER BY tenth)
           / nullif(sum(fraud_count) OVER (PARTITION BY model_kind), 0) AS captured_share
FROM placed
GROUP BY model_kind, tenth
