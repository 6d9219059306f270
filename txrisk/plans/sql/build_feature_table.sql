WITH subjects AS (SELECT *, false AS is_new FROM ${cleaned_history})
SELECT * EXCLUDE (tx_date, is_new) FROM ${derived_features}
