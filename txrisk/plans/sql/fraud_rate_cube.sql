SELECT grouping(tx_date)::INTEGER AS all_dates, grouping(country)::INTEGER AS all_countries,
       grouping(device_type)::INTEGER AS all_devices, tx_date, country, device_type,
       count(*) AS payment_count, count(*) FILTER (is_fraud IN (0, 1)) AS labelled_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       fraud_count / nullif(labelled_count, 0) AS fraud_rate,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM ${cleaned_history}
GROUP BY CUBE (tx_date, country, device_type)
HAVING payment_count > 0
