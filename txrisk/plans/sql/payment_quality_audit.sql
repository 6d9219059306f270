WITH checked AS (
    SELECT 'payments' AS table_name, * FROM payments
    UNION ALL BY NAME
    SELECT 'incoming_payments' AS table_name, * FROM incoming_payments
), counts AS (
    SELECT table_name, count(transaction_id) AS row_count,
           row_count - count(user_id) AS missing_user,
           row_count - count(merchant_id) AS missing_merchant,
           row_count - count(*) FILTER (isfinite(amount)) AS bad_amount,
           count(*) FILTER (isfinite(amount) AND amount < 0) AS negative_amount,
           row_count - count(event_time) AS bad_time,
           row_count - count(*) FILTER (country IN ('US', 'IN', 'UK', 'OTHER')) AS unknown_country,
           row_count - count(*) FILTER (device_type IN ('mobile', 'web', 'pos')) AS unknown_device,
           row_count - count(DISTINCT transaction_id) AS repeated_id
    FROM (VALUES ('payments'), ('incoming_payments')) AS names (table_name)
    LEFT JOIN checked USING (table_name)
    LEFT JOIN ${event_times} USING (tx_timestamp)
    GROUP BY table_name
)
SELECT table_name, check_name, row_count, failed_count
FROM counts UNPIVOT (failed_count FOR check_name IN (
    missing_user, missing_merchant, bad_amount, negative_amount, bad_time, unknown_country,
    unknown_device, repeated_id
))
