WITH RECURSIVE links AS (
    SELECT user_id, merchant_id, count(*) AS frauds
    FROM payments
    WHERE is_fraud = 1 AND user_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY user_id, merchant_id
    HAVING frauds >= 2
), edges (from_type, from_id, to_type, to_id) AS (
    SELECT 'user', user_id, 'merchant', merchant_id FROM links
    UNION ALL
    SELECT 'merchant', merchant_id, 'user', user_id FROM links
), reached (entity_type, entity_id, merchant_id) AS (
    SELECT 'merchant', merchant_id, merchant_id FROM links
    UNION
    SELECT to_type, to_id, merchant_id
    FROM reached JOIN edges ON from_type = entity_type AND from_id = entity_id
), members AS (
    SELECT entity_type, entity_id, min(merchant_id) AS ring_id FROM reached GROUP BY ALL
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users,
           count(DISTINCT merchant_id) AS ring_merchants, sum(frauds)::BIGINT AS ring_frauds
    FROM links JOIN members ON entity_type = 'user' AND entity_id = user_id
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
