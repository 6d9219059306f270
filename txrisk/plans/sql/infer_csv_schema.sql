SELECT file_name, column_name,
       CASE
           WHEN count(field) = 0 THEN 'string'
           WHEN count(field) = count(try_cast(digits AS INTEGER)) THEN 'int'
           WHEN count(field) = count(try_cast(digits AS BIGINT)) THEN 'bigint'
           WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?|NaN')) THEN 'double'
           WHEN count(field) = count(*) FILTER (retyped = field) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS value_count, count(*) - count(field) AS null_count
FROM (
    SELECT *, CASE WHEN regexp_full_match(field, '-?\d+') THEN field END AS digits,
           strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS retyped
    FROM (
        SELECT file_name, unnest(fields) AS field,
               unnest(['transaction_id', 'user_id', 'merchant_id', 'amount', 'country',
                       'device_type', 'timestamp', 'is_fraud']) AS column_name
        FROM ${csv_fields}
    )
)
GROUP BY file_name, column_name
