WITH missing(table_name, column_name, missing_id) AS (
    SELECT 'reports', 'subject_id', subject_id FROM reports ANTI JOIN subjects USING (subject_id)
    UNION ALL
    SELECT 'reports', 'case_id', case_id FROM reports ANTI JOIN cases USING (case_id)
    UNION ALL
    SELECT 'domain_scores', 'score_parent_id', score_parent_id
    FROM domain_scores ANTI JOIN cases ON case_id = score_parent_id
    UNION ALL
    SELECT 'outcome_history', 'subject_id', subject_id
    FROM outcome_history ANTI JOIN subjects USING (subject_id)
    UNION ALL
    SELECT 'outcome_history', 'case_id', case_id
    FROM outcome_history ANTI JOIN cases USING (case_id)
    UNION ALL
    SELECT 'outcome_history', 'score_parent_id', score_parent_id
    FROM outcome_history ANTI JOIN cases c ON c.case_id = score_parent_id
    UNION ALL
    SELECT 'outcome_history', 'option_id', option_id
    FROM outcome_history ANTI JOIN intervention_options USING (option_id)
)
SELECT *, count(*) AS n_rows FROM missing WHERE missing_id IS NOT NULL GROUP BY ALL
