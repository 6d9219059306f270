SELECT arrival_date,
       row_number() OVER (
           PARTITION BY arrival_date
           ORDER BY round(fraud_probability * amount, 6) DESC, transaction_id
       )::INTEGER AS queue_rank,
       transaction_id, amount, fraud_probability, fraud_probability * amount AS expected_loss
FROM ${decided_feed}
WHERE amount > 0
QUALIFY queue_rank <= 50
