WITH scored AS (
    SELECT r.* FROM reported_cases r JOIN domain_scores ON score_parent_id = case_id
), required AS (
    SELECT l.* FROM eligible_links l JOIN domain_scores ON score_parent_id = case_id
)
SELECT 1 AS stage_no, 'subjects' AS stage, count(*) AS n_rows, count(*) AS n_subjects FROM subjects
UNION ALL
SELECT 2, 'reports', count(*), count(DISTINCT subject_id)
FROM subjects JOIN reports USING (subject_id)
UNION ALL
SELECT 3, 'cases', count(*), count(DISTINCT subject_id) FROM reported_cases
UNION ALL
SELECT 4, 'scores', count(*), count(DISTINCT subject_id) FROM scored
UNION ALL
SELECT 5, 'required', count(*), count(DISTINCT subject_id) FROM required
UNION ALL
SELECT 6, 'options', count(*), count(DISTINCT subject_id)
FROM required JOIN intervention_options ON is_inactive = 0
UNION ALL
SELECT 7, 'distinct', count(*), count(DISTINCT subject_id) FROM all_candidates
