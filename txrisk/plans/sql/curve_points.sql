-- The curves of the relation `ranked` (curve, cutoff, is_fraud).
SELECT curve, cutoff, (sum(count(*)) OVER above)::BIGINT AS flagged_count,
       (sum(sum(is_fraud)) OVER above)::BIGINT AS flagged_frauds,
       flagged_frauds / nullif(sum(sum(is_fraud)) OVER whole, 0) AS true_positive_rate,
       (flagged_count - flagged_frauds) / nullif(sum(sum(1 - is_fraud)) OVER whole, 0)
           AS false_positive_rate,
       flagged_frauds / flagged_count AS flag_precision
FROM ranked
GROUP BY curve, cutoff
WINDOW whole AS (PARTITION BY curve), above AS (PARTITION BY curve ORDER BY cutoff DESC)
