-- The typed fields of each readable line, and where that line stands.
SELECT try_cast(fields[1] AS BIGINT) AS transaction_id, fields[2] AS user_id,
       fields[3] AS merchant_id, try_cast(fields[4] AS DOUBLE) AS amount, fields[5] AS country,
       fields[6] AS device_type, try_strptime(fields[7], '%Y-%m-%d %H:%M:%S') AS tx_timestamp,
       try_cast(fields[8] AS INTEGER) AS is_fraud, file_name, line_no, line_id
FROM ${csv_fields}
WHERE regexp_full_match(fields[1], '-?\d+') AND transaction_id IS NOT NULL
  AND (fields[4] IS NULL OR regexp_full_match(fields[4], '-?\d+(\.\d+)?') AND isfinite(amount))
  AND (fields[7] IS NULL OR strftime(tx_timestamp, '%Y-%m-%d %H:%M:%S') = fields[7])
  AND (fields[8] IS NULL OR fields[8] IN ('0', '1'))
