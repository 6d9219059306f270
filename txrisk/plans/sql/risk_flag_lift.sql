WITH labelled AS (
    SELECT *, is_high_amount + high_amount_mobile + merchant_risky_high_amount
              + foreign_high_amount + repeat_user_fast + merchant_velocity_spike AS flags_set
    FROM ${build_feature_table}
    WHERE is_fraud IN (0, 1)
)
SELECT flag_name, count(*) FILTER (fired = 1) AS flagged_count,
       count(*) FILTER (fired = 1 AND is_fraud = 1) AS flagged_frauds,
       count(*) FILTER (fired = 1 AND is_fraud = 1 AND flags_set = 1) AS sole_frauds,
       flagged_frauds / nullif(flagged_count, 0) AS flag_precision,
       flagged_frauds / nullif(sum(is_fraud), 0) AS flag_recall,
       flag_precision / nullif(avg(is_fraud), 0) AS lift
FROM labelled UNPIVOT (fired FOR flag_name IN (
    is_high_amount, high_amount_mobile, merchant_risky_high_amount, foreign_high_amount,
    repeat_user_fast, merchant_velocity_spike
))
GROUP BY flag_name
