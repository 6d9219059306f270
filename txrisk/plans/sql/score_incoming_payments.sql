SELECT transaction_id, user_id, merchant_id,
       if(merchant_id IN (SELECT merchant_id FROM payments), 1, 0) AS known_merchant,
       model_id, fraud_probability, predicted_fraud
FROM ${decided_feed}
