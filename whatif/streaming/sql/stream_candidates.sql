SELECT subject_id, case_id, score, option_id, min(reported_at) AS first_reported_at
FROM all_candidates JOIN reports USING (subject_id, case_id)
GROUP BY ALL
