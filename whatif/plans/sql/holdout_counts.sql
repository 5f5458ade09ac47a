SELECT subject_id,
    coalesce(offered, 0) AS candidate_rows,
    candidate_rows + coalesce(own, 0) AS scored_rows,
    (SELECT count(*) FROM usable_outcomes) - coalesce(own, 0) AS training_rows,
    (SELECT count(*) FROM usable_outcomes) + candidate_rows AS total_rows
FROM subjects
LEFT JOIN (SELECT subject_id, count(*) AS own FROM usable_outcomes GROUP BY ALL) USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS offered FROM scorable_candidates GROUP BY ALL)
    USING (subject_id)
