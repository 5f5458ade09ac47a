SELECT DISTINCT l.*, score FROM eligible_links l JOIN domain_scores ON score_parent_id = case_id
