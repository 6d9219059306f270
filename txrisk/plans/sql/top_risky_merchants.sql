WITH pairs AS (
    SELECT country, merchant_id, count(*) AS labelled_count, sum(is_fraud)::BIGINT AS fraud_count,
           avg(is_fraud) AS fraud_rate,
           coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM ${cleaned_history}
    WHERE country IS NOT NULL AND merchant_id IS NOT NULL AND is_fraud IN (0, 1)
    GROUP BY country, merchant_id
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY fraud_count DESC, merchant_id)::INTEGER
           AS risk_rank,
       * EXCLUDE (country)
FROM pairs
WHERE fraud_count * 25 > labelled_count
QUALIFY risk_rank <= 10
