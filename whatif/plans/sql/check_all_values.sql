SELECT report_id,
    coalesce(report_id >= 1 AND subject_id >= 1 AND case_id >= 1, false) AS ids_ok,
    list_bool_and([coalesce(length(word) >= 1, false) FOR word IN keywords]) AS keywords_ok,
    (SELECT bool_and(coalesce(score >= 1, false))
     FROM domain_scores WHERE score_parent_id = case_id) AS scores_ok
FROM reports
