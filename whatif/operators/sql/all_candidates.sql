-- Every distinct combination of a person, a reported case, one of its scores and an active option.
SELECT DISTINCT
    o.option_id, s.subject_id, s.gender, s.birth_date, s.marital_status_id, s.residence_id,
    c.case_id, c.classification, c.theme_id, d.score_parent_id, d.score,
    1 AS goal_reached, 'Nee' AS relapsed
FROM subjects s
JOIN reports r ON r.subject_id = s.subject_id
JOIN cases c ON c.case_id = r.case_id
JOIN (SELECT DISTINCT score_parent_id, score FROM domain_scores) d ON d.score_parent_id = c.case_id
JOIN intervention_options o ON o.is_inactive = 0
WHERE s.marital_status_id IS NOT NULL AND s.residence_id IS NOT NULL AND c.theme_id IS NOT NULL
