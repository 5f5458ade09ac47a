SELECT file_name, line_no, status AS reason, bad_column, line_text
FROM checked_lines
WHERE status IN ('malformed', 'bad_value')
