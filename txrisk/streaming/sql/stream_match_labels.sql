SELECT payment.transaction_id, update_id, merchant_id, arrived_at, reported_at, is_fraud
FROM (SELECT DISTINCT * FROM incoming_payments) AS payment
LEFT JOIN (SELECT DISTINCT * FROM label_updates WHERE is_fraud IN (0, 1)) AS verdict
       ON verdict.transaction_id = payment.transaction_id
      AND reported_at BETWEEN arrived_at AND arrived_at + INTERVAL 7 DAYS
