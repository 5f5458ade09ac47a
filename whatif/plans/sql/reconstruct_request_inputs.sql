WITH requests AS (
    SELECT DISTINCT request_id, requested_at,
        nullif(regexp_extract(subject_ref, '^ *([0-9]{1,18}) *$', 1), '')::BIGINT AS subject_id
    FROM score_requests
), versions AS (
    SELECT subject_id, changed_at, update_id, is_deleted, gender, from_date AS birth_date,
        marital_status_id, residence_id
    FROM dated_updates
    UNION ALL
    SELECT subject_id, '-infinity'::TIMESTAMP, NULL, false, gender, birth_date,
        marital_status_id, residence_id
    FROM subjects
), people AS (
    SELECT * FROM requests JOIN versions USING (subject_id)
    WHERE changed_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT DISTINCT request_id, p.subject_id, c.case_id, score, option_id, update_id, gender,
    marital_status_id, residence_id, classification, theme_id,
    (year(requested_at) - year(birth_date)
        - (strftime(requested_at, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS age
FROM people p
JOIN reports r ON r.subject_id = p.subject_id AND r.received_at <= p.requested_at
JOIN cases c ON c.case_id = r.case_id
JOIN domain_scores d ON d.score_parent_id = c.case_id AND d.scored_at <= p.requested_at
JOIN intervention_options o ON o.is_inactive = 0
WHERE NOT is_deleted
    AND marital_status_id IS NOT NULL AND residence_id IS NOT NULL AND theme_id IS NOT NULL
