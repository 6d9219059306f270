WITH lines AS ${accepted_lines},
versions AS (
    SELECT transaction_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no, line_id) FROM lines)
    GROUP BY transaction_id
)
SELECT * EXCLUDE (line_id, version_count), count(*) OVER same_id AS line_count, version_count,
       first_value(amount) OVER (same_id ORDER BY file_name, line_no, line_id) AS first_amount
FROM lines JOIN versions USING (transaction_id)
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (same_id ORDER BY file_name, line_no, line_id) = line_count
