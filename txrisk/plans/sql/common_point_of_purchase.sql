WITH placed AS (
    SELECT * FROM ${cleaned_history}
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT visit.merchant_id, count(DISTINCT visit.user_id) AS visitor_count,
       count(DISTINCT fraud.user_id) AS victim_count, victim_count / visitor_count AS victim_share
FROM placed AS visit
LEFT JOIN (SELECT * FROM placed WHERE is_fraud = 1) AS fraud
       ON fraud.user_id = visit.user_id AND fraud.merchant_id <> visit.merchant_id
      AND fraud.event_time > visit.event_time AND fraud.event_time <= visit.event_time + 604800
WHERE visit.is_fraud = 0
GROUP BY visit.merchant_id
