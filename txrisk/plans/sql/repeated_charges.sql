WITH charges AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY user_id, merchant_id, amount ORDER BY event_time, transaction_id
    ) AS gap_seconds
    FROM ${cleaned_history}
    WHERE amount > 0 AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap_seconds > 60) OVER (
        PARTITION BY user_id, merchant_id, amount ORDER BY event_time, transaction_id
    ) AS run
    FROM charges
)
SELECT transaction_id, user_id, merchant_id, amount,
       first_value(transaction_id) OVER in_run AS first_transaction_id,
       row_number() OVER in_run - 1 AS repeat_no, gap_seconds
FROM numbered
WINDOW in_run AS (
    PARTITION BY user_id, merchant_id, amount, run ORDER BY event_time, transaction_id
)
QUALIFY repeat_no > 0
