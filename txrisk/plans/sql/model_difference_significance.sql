WITH models AS (FROM saved_models),
placed AS (
    SELECT model_id, model_kind, record_id, is_fraud,
           if(is_fraud = 1,
              (sum(1 - is_fraud) OVER (scorer ORDER BY cutoff) - sum(1 - is_fraud) OVER tied / 2)
                  / sum(1 - is_fraud) OVER scorer,
              (sum(is_fraud) OVER (scorer ORDER BY cutoff DESC) - sum(is_fraud) OVER tied / 2)
                  / sum(is_fraud) OVER scorer) AS placement
    FROM ${labelled_scores}
    WINDOW scorer AS (PARTITION BY model_id, model_kind),
           tied AS (PARTITION BY model_id, model_kind, cutoff)
), classes AS (
    SELECT a.model_id AS first_model_id, a.model_kind AS first_kind,
           b.model_id AS second_model_id, b.model_kind AS second_kind, a.is_fraud,
           avg(a.placement) AS first_mean, avg(b.placement) AS second_mean,
           var_samp(a.placement - b.placement) / count(*) AS variance
    FROM placed a JOIN placed b
      ON a.record_id = b.record_id AND (a.model_id, a.model_kind) < (b.model_id, b.model_kind)
    GROUP BY ALL
)
SELECT first_model_id, first_kind, second_model_id, second_kind,
       arg_max(first_mean, is_fraud) AS first_roc_auc,
       arg_max(second_mean, is_fraud) AS second_roc_auc,
       sqrt(sum(variance)) AS standard_error,
       (abs(first_roc_auc - second_roc_auc) > 1.96 * standard_error)::INTEGER AS is_significant
FROM classes
GROUP BY first_model_id, first_kind, second_model_id, second_kind
