-- Each payment's latest conclusive update.
SELECT transaction_id, update_id, is_fraud AS verdict
FROM label_updates
WHERE is_fraud IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY reported_at DESC, update_id DESC
) = 1
