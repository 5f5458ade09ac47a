WITH flags AS (
    SELECT subject_id,
        EXISTS (SELECT 1 FROM reports r
                WHERE r.subject_id = s.subject_id AND received_at >= '2025-02-01') AS new_report,
        EXISTS (SELECT 1 FROM reports r JOIN domain_scores ON score_parent_id = case_id
                WHERE r.subject_id = s.subject_id AND scored_at >= '2025-02-01') AS new_score,
        EXISTS (SELECT 1 FROM subject_updates u
                WHERE u.subject_id = s.subject_id AND changed_at >= '2025-02-01') AS updated,
        coalesce(strftime(birth_date, '%m%d') BETWEEN '0201' AND '0228', false) AS aged
    FROM subjects s
)
SELECT * FROM flags WHERE new_report OR new_score OR updated OR aged
