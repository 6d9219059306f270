WITH scaled AS (
    SELECT record_id AS id, feature, if(std_value = 0, 0, (value - mean_value) / std_value) AS z
    FROM ${record_values} JOIN ${export_scaler_json} USING (feature)
), weighted AS (
    SELECT record_id, is_fraud,
           if(is_fraud = 1, count(*) OVER () / count(*) FILTER (is_fraud = 1) OVER (), 1)
               AS class_weight
    FROM feature_records
)
SELECT record_id, wide.* EXCLUDE (id), is_fraud, class_weight
FROM weighted JOIN ${scaled_columns} AS wide ON id = record_id
WHERE is_fraud IN (0, 1)
