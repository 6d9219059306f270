SELECT * EXCLUDE (file_name, line_no, line_id) FROM ${accepted_lines}
