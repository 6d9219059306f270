-- The feed's new payments with all their features.
WITH subjects AS ${all_payments}
SELECT * FROM ${derived_features} WHERE is_new
