-- Each line with its status and, if a field holds a bad value, the name of the first such field.
WITH checked_fields(field_no, name, kind) AS (
    VALUES (1, 'option_id', 'long'), (3, 'subject_id', 'long'), (5, 'birth_date', 'moment'),
           (6, 'marital_status_id', 'long'), (7, 'residence_id', 'long'), (8, 'case_id', 'long'),
           (10, 'theme_id', 'long'), (11, 'score_parent_id', 'long'), (12, 'score', 'int'),
           (14, 'goal_reached', 'int')
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS field_no
    FROM split_lines
    WHERE len(fields) = 15
), bad AS (
    SELECT file_name, line_no, arg_min(name, field_no) AS bad_column
    FROM cells JOIN checked_fields USING (field_no)
    WHERE cell <> '' AND NOT CASE kind
        WHEN 'long'
            THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'int'
            THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
        ELSE regexp_full_match(cell, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND cell >= '0001'
            AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    END
    GROUP BY ALL
)
SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN len(fields) IS DISTINCT FROM 15 THEN 'malformed'
         WHEN bad_column IS NOT NULL THEN 'bad_value'
         ELSE 'accepted' END AS status
FROM split_lines LEFT JOIN bad USING (file_name, line_no)
