-- The new payments of `subjects` with windows over the payments whose `turn` is not after theirs.
SELECT * FROM subjects
JOIN (
    SELECT own.transaction_id, avg(other.amount) AS avg_amount_user_24h,
           count(*) FILTER (coalesce(own.event_time - other.event_time, 0) <= 3600)
               AS tx_count_user_1h
    FROM (FROM subjects WHERE is_new) own JOIN subjects other
      ON own.user_id IS NOT DISTINCT FROM other.user_id AND other.turn <= own.turn
     AND (own.event_time IS NULL) = (other.event_time IS NULL)
     AND coalesce(own.event_time - other.event_time, 0) BETWEEN 0 AND 86400
    GROUP BY own.transaction_id
) USING (transaction_id)
JOIN (
    SELECT own.transaction_id, count(*) AS tx_count_merchant_1h
    FROM (FROM subjects WHERE is_new) own JOIN subjects other
      ON own.merchant_id IS NOT DISTINCT FROM other.merchant_id AND other.turn <= own.turn
     AND (own.event_time IS NULL) = (other.event_time IS NULL)
     AND coalesce(own.event_time - other.event_time, 0) BETWEEN 0 AND 3600
    GROUP BY own.transaction_id
) USING (transaction_id)
