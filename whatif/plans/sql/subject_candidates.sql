SELECT * FROM all_candidates WHERE subject_id = 6
