-- The trapezoid areas under the curves of the relation `ranked`.
SELECT curve, max(flagged_count) AS record_count, max(flagged_frauds) AS fraud_count,
       sum(roc_step) AS roc_auc, CASE WHEN roc_auc IS NOT NULL THEN sum(pr_step) END AS pr_auc
FROM (
    SELECT *,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER along)
               * (true_positive_rate + lag(true_positive_rate, 1, 0) OVER along) / 2 AS roc_step,
           (true_positive_rate - lag(true_positive_rate, 1, 0) OVER along)
               * (flag_precision + lag(flag_precision, 1, flag_precision) OVER along) / 2 AS pr_step
    FROM ${curve_points}
    WINDOW along AS (PARTITION BY curve ORDER BY cutoff DESC)
)
GROUP BY curve
