SELECT transaction_id, user_id, merchant_id, amount, nullif(country, '') AS country,
       nullif(device_type, '') AS device_type,
       make_timestamp(event_time * 1000000) AS tx_timestamp, is_fraud
FROM ${cleaned_history}
