WITH subjects AS (
    SELECT *, coalesce(arrived_at::DATE, DATE '0001-01-01') AS turn FROM ${all_payments}
), days AS (
    SELECT DISTINCT turn AS run_date FROM subjects WHERE is_new
), verdicts AS (
    SELECT run_date, transaction_id, arg_max(is_fraud, (reported_at, update_id)) AS verdict
    FROM days JOIN label_updates ON reported_at < run_date AND is_fraud IN (0, 1)
    GROUP BY ALL
), profiles AS (
    SELECT run_date, merchant_id, count(*) AS tx_count_merchant,
           avg(coalesce(verdict, is_fraud)) AS merchant_fraud_rate,
           avg(amount) AS merchant_avg_amount
    FROM days JOIN subjects ON turn < run_date LEFT JOIN verdicts USING (run_date, transaction_id)
    GROUP BY ALL
), deployed AS (
    SELECT run_date, coalesce(arg_max(model_id, (deployed_at, deployment_id)),
                              (SELECT min(model_id) FROM saved_models)) AS model_id
    FROM days LEFT JOIN (FROM model_deployments SEMI JOIN saved_models USING (model_id))
      ON deployed_at <= run_date
    GROUP BY run_date
), profiled AS (
    FROM (SELECT *, turn AS run_date FROM ${known_windows})
    LEFT JOIN profiles USING (run_date, merchant_id)
), models AS (FROM saved_models),
featured AS (SELECT transaction_id AS id, * FROM ${ratios_and_flags}),
inputs AS ${feature_vectors}
SELECT transaction_id, run_date, tx_count_user_1h, tx_count_merchant_1h, tx_count_merchant,
       merchant_fraud_rate, model_id, fraud_probability, predicted_fraud
FROM inputs JOIN deployed USING (run_date) JOIN ${tree_scores} USING (id, model_id)
