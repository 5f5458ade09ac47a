WITH cells AS (
    SELECT file_name, line_no, len(fields) AS n_fields, unnest(fields) AS cell,
        generate_subscripts(fields, 1) AS field_no
    FROM split_lines
), fits AS (
    SELECT *,
        regexp_full_match(cell, '-?\d+') AS whole,
        regexp_full_match(cell, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?(\.\d+)?)?') AND cell >= '0001'
            AND try_strptime(split_part(cell, '.', 1), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
                IS NOT NULL AS moment
    FROM cells
    WHERE line_no <> 1 AND cell <> ''
)
SELECT file_name, field_no::INT AS field_no, h.cell AS column_name,
    CASE WHEN bool_and(whole AND try_cast(v.cell AS INT) IS NOT NULL) THEN 'int'
         WHEN bool_and(whole AND try_cast(v.cell AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(v.cell, '-?\d+(\.\d+)?')) THEN 'double'
         WHEN bool_and(moment) THEN 'timestamp'
         WHEN bool_and(lower(v.cell) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(v.cell) AS n_values
FROM cells h LEFT JOIN fits v USING (file_name, n_fields, field_no)
WHERE h.line_no = 1
GROUP BY file_name, field_no, h.cell
