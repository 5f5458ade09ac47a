WITH deciding AS (
    SELECT * FROM dated_updates
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM subjects ANTI JOIN deciding USING (subject_id)
UNION ALL
SELECT subject_id, gender, from_date, marital_status_id, residence_id, update_id
FROM deciding
WHERE NOT is_deleted
