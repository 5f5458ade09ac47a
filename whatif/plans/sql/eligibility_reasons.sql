WITH counts AS (
    SELECT s.*,
        (SELECT count(*) FROM all_candidates c WHERE c.subject_id = s.subject_id) AS n_candidates,
        (SELECT count(*) FROM scorable_candidates c WHERE c.subject_id = s.subject_id) AS n_scorable
    FROM subjects s
), themed AS (
    SELECT * FROM reported_cases WHERE theme_id IS NOT NULL
), scored AS (
    SELECT * FROM themed SEMI JOIN domain_scores ON score_parent_id = case_id
)
SELECT subject_id,
    CASE WHEN marital_status_id IS NULL THEN 'no_marital_status'
         WHEN residence_id IS NULL THEN 'no_residence'
         WHEN subject_id NOT IN (SELECT subject_id FROM reported_cases) THEN 'no_case'
         WHEN subject_id NOT IN (SELECT subject_id FROM themed) THEN 'no_theme'
         WHEN subject_id NOT IN (SELECT subject_id FROM scored) THEN 'no_score'
         WHEN NOT EXISTS (SELECT 1 FROM intervention_options WHERE is_inactive = 0) THEN 'no_option'
         WHEN n_scorable = 0 THEN 'incomplete'
         ELSE 'scorable' END AS status,
    n_candidates, n_scorable
FROM counts
