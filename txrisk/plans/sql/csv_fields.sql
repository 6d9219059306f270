-- The eight unquoted fields of each well-formed line; an empty field is null.
SELECT file_name, line_no, line_id,
       [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM csv_lines
WHERE regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){8}')
  AND raw_line <> 'transaction_id,user_id,merchant_id,amount,country,device_type,timestamp,is_fraud'
