-- Each standardised feature of the relation `inputs` (id, vector, lenient) under each of `models`.
SELECT model_id, id, feature,
       CASE WHEN std <> 0 THEN (vector[feature_no + 1] - mean) / std
            WHEN lenient THEN (vector[feature_no + 1] - mean) / 1e-8
            ELSE 0 END AS z
FROM inputs, (
    SELECT model_id, unnest((scaler_json::JSON).feature_order::VARCHAR[]) AS feature,
           unnest((scaler_json::JSON).mean::DOUBLE[]) AS mean,
           unnest((scaler_json::JSON).std::DOUBLE[]) AS std
    FROM models
) JOIN ${feature_names} USING (feature)
