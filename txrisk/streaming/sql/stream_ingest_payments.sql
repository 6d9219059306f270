SELECT transaction_id, user_id, merchant_id, amount, country, device_type, event_time, tx_date,
       epoch(date_trunc('second', arrived_at))::BIGINT - event_time AS delay_seconds
FROM ${cleaned_feed}
WHERE is_new AND event_time IS NOT NULL
