WITH models AS (FROM saved_models),
inputs AS (FROM ${checked_requests} WHERE is_accepted),
compared AS (
    SELECT model_id, fraud_probability AS earlier,
           arg_max(fraud_probability, model_id) OVER (PARTITION BY id) AS newest
    FROM ${tree_scores}
)
SELECT model_id, count(*) FILTER (earlier > 0.5 AND newest > 0.5) AS both_flagged,
       count(*) FILTER (earlier > 0.5 AND newest <= 0.5) AS only_old_flagged,
       count(*) FILTER (earlier <= 0.5 AND newest > 0.5) AS only_new_flagged,
       count(*) FILTER (earlier <= 0.5 AND newest <= 0.5) AS neither_flagged,
       avg(abs(earlier - newest)) AS mean_shift, max(abs(earlier - newest)) AS max_shift
FROM models LEFT JOIN compared USING (model_id)
WHERE model_id < (SELECT max(model_id) FROM models)
GROUP BY model_id
