SELECT subject_id, case_id, first_received_at, first_scored_at,
    CASE WHEN first_scored_at IS NOT NULL THEN greatest(first_received_at, first_scored_at) END
        AS ready_at
FROM (SELECT subject_id, case_id, min(received_at) AS first_received_at FROM reports GROUP BY ALL)
LEFT JOIN (SELECT score_parent_id AS case_id, min(scored_at) AS first_scored_at
           FROM domain_scores WHERE score IS NOT NULL GROUP BY ALL) USING (case_id)
WHERE subject_id IS NOT NULL AND case_id IS NOT NULL
