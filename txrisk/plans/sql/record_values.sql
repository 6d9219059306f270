-- One row per archived record and filled feature.
SELECT record_id, is_fraud, feature, feature_no, vector[feature_no + 1] AS value
FROM ${record_vectors}, ${feature_names}
