WITH counted AS (
    SELECT transaction_id,
           rank() OVER (PARTITION BY user_id ORDER BY event_time) - 1 AS prior_count,
           event_time - max(event_time) OVER (
               PARTITION BY user_id ORDER BY event_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS idle_seconds,
           if(merchant_id IS NULL, NULL,
              rank() OVER (PARTITION BY user_id, merchant_id ORDER BY event_time) - 1) AS merchants,
           if(country IS NULL, NULL,
              rank() OVER (PARTITION BY user_id, country ORDER BY event_time) - 1) AS countries,
           if(device_type IS NULL, NULL,
              rank() OVER (PARTITION BY user_id, device_type ORDER BY event_time) - 1) AS devices,
           if(merchants = 0, 1, 0) + if(countries = 0, 1, 0) + if(devices = 0, 1, 0)
               AS novelty_count
    FROM ${cleaned_history}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT transaction_id, user_id, prior_count, idle_seconds, merchants AS same_merchant_count,
       countries AS same_country_count, devices AS same_device_count, novelty_count
FROM payments LEFT JOIN counted USING (transaction_id)
