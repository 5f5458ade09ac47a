-- The unquoted fields of each line, or null if the line is not well formed.
SELECT *,
    CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*')
    THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] END AS fields
FROM history_lines
