-- The job recounts the candidates of its sketch, so its result is exact.
SELECT entity_type, entity_id, count(*) AS estimated_count
FROM payments UNPIVOT (entity_id FOR entity_type IN (user_id AS 'user', merchant_id AS 'merchant'))
GROUP BY entity_type, entity_id
HAVING estimated_count * 100 >= (SELECT count(*) FROM payments)
