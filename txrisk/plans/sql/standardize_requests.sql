WITH models AS ${newest_model},
inputs AS (FROM ${checked_requests} WHERE is_accepted),
scaled AS ${scaled_inputs}
SELECT * RENAME (id AS request_id) FROM ${scaled_columns}
