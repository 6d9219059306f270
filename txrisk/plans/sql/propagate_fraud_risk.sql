WITH RECURSIVE paired AS (
    SELECT * FROM payments WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
), ends (entity_type, entity_id, other_type, other_id, is_fraud) AS (
    SELECT 'user', user_id, 'merchant', merchant_id, is_fraud FROM paired
    UNION ALL
    SELECT 'merchant', merchant_id, 'user', user_id, is_fraud FROM paired
), entities AS (
    SELECT entity_type, entity_id, count(DISTINCT other_id) AS neighbour_count,
           coalesce(avg(is_fraud) FILTER (is_fraud IN (0, 1)), 0) AS own_rate
    FROM ends
    GROUP BY entity_type, entity_id
), neighbours AS (
    SELECT DISTINCT entity_type, entity_id, own_rate, other_type, other_id
    FROM ends JOIN entities USING (entity_type, entity_id)
), risks (step, risk_type, risk_id, risk_score) AS (
    SELECT 0, entity_type, entity_id, own_rate FROM entities
    UNION ALL
    SELECT step + 1, entity_type, entity_id, 0.5 * own_rate + 0.5 * avg(risk_score)
    FROM risks JOIN neighbours ON other_type = risk_type AND other_id = risk_id
    WHERE step < 10
    GROUP BY step, entity_type, entity_id, own_rate
)
SELECT entities.*, risk_score
FROM entities JOIN risks ON entity_type = risk_type AND entity_id = risk_id AND step = 10
