-- The change log with its birth text read in both forms.
SELECT *,
    CASE WHEN regexp_full_match(birth_text, '\d{4}-\d\d?-\d\d?') AND birth_text >= '0001'
         THEN try_strptime(birth_text, '%Y-%m-%d')::DATE END AS from_date,
    CASE WHEN regexp_full_match(birth_text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
              AND birth_text >= '0001'
         THEN try_strptime(birth_text, '%Y-%m-%d %H:%M:%S')::DATE END AS from_timestamp
FROM subject_updates
