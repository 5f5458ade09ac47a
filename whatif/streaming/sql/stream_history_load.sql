SELECT file_name, count(*) FILTER (status = 'accepted') AS accepted_rows,
    count(*) FILTER (status IN ('malformed', 'bad_value')) AS rejected_rows,
    max(delivered_at) AS delivered_at
FROM checked_lines
GROUP BY ALL
