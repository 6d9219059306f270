-- The archived records as inputs for scoring.
WITH featured AS (SELECT record_id AS id, * FROM feature_records)
SELECT * FROM ${feature_vectors}
