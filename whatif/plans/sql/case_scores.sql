SELECT c.*, score_parent_id, score FROM cases c JOIN domain_scores ON score_parent_id = case_id
