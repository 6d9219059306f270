SELECT request_id, verdict,
       if(verdict = 'malformed', NULL, array_to_string(absent_names, ',')) AS absent_fields,
       if(verdict = 'malformed', NULL, array_to_string(invalid_names, ',')) AS invalid_fields
FROM ${checked_requests}
