SELECT * FROM all_candidates
