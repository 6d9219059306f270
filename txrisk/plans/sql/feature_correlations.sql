WITH variables AS (
    SELECT record_id, feature, feature_no, value FROM ${record_values} WHERE is_fraud IN (0, 1)
    UNION ALL
    SELECT record_id, 'is_fraud', 13, is_fraud FROM feature_records WHERE is_fraud IN (0, 1)
)
SELECT a.feature AS first_name, b.feature AS second_name,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM variables AS a JOIN variables AS b ON a.record_id = b.record_id AND a.feature_no < b.feature_no
GROUP BY a.feature, b.feature
