SELECT subject_id, case_id, score, option_id, goal_reached, relapsed FROM all_candidates
