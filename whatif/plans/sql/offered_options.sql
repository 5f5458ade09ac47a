SELECT subject_id, case_id, score, option_id FROM all_candidates
