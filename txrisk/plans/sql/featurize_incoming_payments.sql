SELECT * EXCLUDE (
    country, device_type, is_risky_user, is_risky_merchant, is_fraud, tx_timestamp, tx_date,
    is_new, arrived_at, is_timely
)
FROM ${new_payment_features}
