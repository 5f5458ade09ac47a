WITH earlier AS (
    SELECT
        subject_id, case_id, score, option_id, gender, birth_date, marital_status_id, residence_id
    FROM all_candidates
), later AS (
    SELECT DISTINCT
        subject_id, case_id, score, option_id, gender, birth_date, marital_status_id, residence_id
    FROM apply_subject_updates
    JOIN reports USING (subject_id)
    JOIN (SELECT DISTINCT case_id, theme_id, score FROM case_scores) USING (case_id)
    JOIN intervention_options ON is_inactive = 0
    WHERE marital_status_id IS NOT NULL AND residence_id IS NOT NULL AND theme_id IS NOT NULL
), changed AS (
    SELECT *, 'delete' AS kind FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, 'insert' FROM (FROM later EXCEPT FROM earlier)
)
SELECT subject_id, case_id, score, option_id,
    CASE WHEN count(*) OVER same_key = 2 THEN 'update' ELSE kind END AS change_kind,
    gender, birth_date, marital_status_id, residence_id
FROM changed
WINDOW same_key AS (PARTITION BY subject_id, case_id, score, option_id)
QUALIFY kind = max(kind) OVER same_key
