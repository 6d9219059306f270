-- The time texts of both payment tables that survive a round trip, with their epoch seconds.
SELECT tx_timestamp, epoch(parsed)::BIGINT AS event_time, parsed::DATE AS tx_date
FROM (
    SELECT tx_timestamp, try_strptime(tx_timestamp, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM (SELECT tx_timestamp FROM payments UNION SELECT tx_timestamp FROM incoming_payments)
)
WHERE strftime(parsed, '%Y-%m-%d %H:%M:%S') = tx_timestamp AND year(parsed) > 0
