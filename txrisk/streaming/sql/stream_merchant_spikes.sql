SELECT merchant_id, (floor(event_time / 900)::BIGINT - steps_back) * 900 AS window_start,
       count(*) AS payment_count, coalesce(sum(amount), 0) AS amount_sum
FROM (SELECT *, unnest(range(4)) AS steps_back FROM ${cleaned_feed})
WHERE is_timely AND merchant_id IS NOT NULL
GROUP BY merchant_id, window_start
HAVING payment_count > 20
