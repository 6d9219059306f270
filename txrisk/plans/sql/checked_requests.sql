-- Each distinct request with its verdict, as an input for lenient scoring.
SELECT request_id AS id, request_id, received_at, caller,
       CASE WHEN NOT is_object THEN 'malformed' WHEN bool_or(is_invalid) THEN 'invalid'
            WHEN bool_or(is_absent) THEN 'incomplete' ELSE 'complete' END AS verdict,
       verdict IN ('complete', 'incomplete') AS is_accepted,
       coalesce(list(feature ORDER BY feature_no) FILTER (is_absent), []) AS absent_names,
       coalesce(list(feature ORDER BY feature_no) FILTER (is_invalid), []) AS invalid_names,
       list(value ORDER BY feature_no) AS vector, true AS lenient
FROM ${request_fields}
GROUP BY request_id, received_at, caller, is_object
