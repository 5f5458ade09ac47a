WITH requests AS (
    SELECT DISTINCT request_id,
        nullif(regexp_extract(subject_ref, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS subject_id
    FROM score_requests
)
SELECT request_id, subject_id,
    CASE WHEN subject_id IS NULL THEN 'malformed'
         WHEN subject_id NOT IN (SELECT subject_id FROM subjects) THEN 'unknown_subject'
         WHEN n IS NULL THEN 'no_candidates'
         ELSE 'accepted' END AS status,
    coalesce(n, 0) AS n_candidates
FROM requests
LEFT JOIN (SELECT subject_id, count(*) AS n FROM scorable_candidates GROUP BY ALL)
    USING (subject_id)
