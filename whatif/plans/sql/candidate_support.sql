SELECT c.subject_id, c.case_id, c.score, c.option_id, count(h.relapsed) AS peer_rows,
    count(*) FILTER (h.relapsed = 'Ja') AS peer_relapses, avg((h.relapsed = 'Ja')::INT) AS peer_rate
FROM all_candidates c
LEFT JOIN (SELECT * FROM outcome_history WHERE goal_reached = 1) h
    ON h.subject_id <> c.subject_id AND h.option_id = c.option_id
    AND h.classification = c.classification AND h.theme_id = c.theme_id AND h.score = c.score
GROUP BY ALL
