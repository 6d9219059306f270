-- A feature that equals its mean is 0 once it is standardised.
WITH models AS ${newest_model},
variants AS (
    SELECT * FROM (
        SELECT unnest((scaler_json::JSON).feature_order::VARCHAR[]) AS feature,
               unnest((scaler_json::JSON).mean::DOUBLE[]) AS mean
        FROM models
    ) JOIN ${feature_names} USING (feature)
    UNION ALL BY NAME
    SELECT 'none' AS feature
), inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, record_id, is_fraud, feature AS curve, lenient,
           list_transform(vector, lambda value, place: if(place = feature_no + 1, mean, value))
               AS vector
    FROM ${record_vectors}, variants
    WHERE is_fraud IN (0, 1)
), ranked AS (
    SELECT *, round(fraud_probability, 9) AS cutoff FROM inputs JOIN ${tree_scores} USING (id)
), areas AS ${curve_areas},
changes AS (
    SELECT ranked.curve,
           count(*) FILTER (ranked.predicted_fraud <> intact.predicted_fraud) AS changed_decisions
    FROM ranked JOIN (FROM ranked WHERE curve = 'none') AS intact USING (record_id)
    GROUP BY ranked.curve
)
SELECT curve AS feature, (SELECT roc_auc FROM areas WHERE curve = 'none') AS base_roc_auc,
       roc_auc AS ablated_roc_auc, changed_decisions
FROM areas JOIN changes USING (curve)
WHERE curve <> 'none'
