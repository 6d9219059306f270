SELECT transaction_id, payments.is_fraud AS previous_is_fraud,
       coalesce(verdict, payments.is_fraud) AS is_fraud, update_id
FROM payments LEFT JOIN ${winning_verdicts} USING (transaction_id)
