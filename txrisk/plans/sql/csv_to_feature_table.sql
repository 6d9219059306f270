WITH subjects AS (
    SELECT *, epoch(tx_timestamp)::BIGINT AS event_time, false AS is_new
    FROM ${ingest_csv_transactions}
)
SELECT * EXCLUDE (is_new) FROM ${derived_features}
