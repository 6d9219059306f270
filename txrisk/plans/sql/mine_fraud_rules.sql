WITH labelled AS (SELECT * FROM ${build_feature_table} WHERE is_fraud IN (0, 1)),
limits(amount_above) AS (VALUES (NULL), (1500), (2000), (2500), (3000)),
rules AS (
    SELECT country, device_type, is_risky_user, is_risky_merchant, repeat_user_fast,
           merchant_velocity_spike, amount_above, count(*) AS matched_count,
           sum(is_fraud)::BIGINT AS fraud_count, fraud_count / matched_count AS fraud_rate
    FROM labelled JOIN limits ON amount_above IS NULL OR amount > amount_above
    GROUP BY amount_above, CUBE (country, device_type, is_risky_user, is_risky_merchant,
                                 repeat_user_fast, merchant_velocity_spike)
    HAVING (grouping(country) = 1 OR country IS NOT NULL)
       AND (grouping(device_type) = 1 OR device_type IS NOT NULL)
       AND (grouping(is_risky_user) = 1 OR is_risky_user = 1)
       AND (grouping(is_risky_merchant) = 1 OR is_risky_merchant = 1)
       AND (grouping(repeat_user_fast) = 1 OR repeat_user_fast = 1)
       AND (grouping(merchant_velocity_spike) = 1 OR merchant_velocity_spike = 1)
       AND 100 * fraud_count >= (SELECT sum(is_fraud) FROM labelled)
), described AS (
    SELECT *, [term FOR term IN [
        'country ' || country, 'device ' || device_type, 'user ' || is_risky_user,
        'merchant ' || is_risky_merchant, 'fast ' || repeat_user_fast,
        'spike ' || merchant_velocity_spike, 'amount ' || amount_above
    ] IF term IS NOT NULL] AS terms
    FROM rules
)
SELECT * EXCLUDE (terms) FROM described narrow
WHERE fraud_rate >= 0.2 AND fraud_rate > (
    SELECT max(wide.fraud_rate) FROM described wide
    WHERE len(wide.terms) = len(narrow.terms) - 1 AND list_has_all(narrow.terms, wide.terms)
)
