WITH spaced AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM ${cleaned_feed}
    WHERE is_timely AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY user_id ORDER BY event_time) AS run
    FROM spaced
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS payment_count, count(DISTINCT merchant_id) AS merchant_count
FROM numbered
GROUP BY user_id, run
HAVING payment_count > 3
