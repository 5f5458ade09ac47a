SELECT subject_id, case_id, option_id, score, goal_reached, relapsed,
    CASE WHEN subject_id IN (SELECT subject_id FROM cohort_members) THEN 'score' ELSE 'train' END
        AS side
FROM outcome_history
WHERE subject_id IS NOT NULL
