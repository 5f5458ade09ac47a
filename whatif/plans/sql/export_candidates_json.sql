SELECT subject_id, case_id, score, option_id, json_merge_patch('{}', to_json(c))::VARCHAR AS record
FROM all_candidates c SEMI JOIN cohort_members USING (subject_id)
