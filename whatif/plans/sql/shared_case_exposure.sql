SELECT l.subject_id, l.case_id, count(*) AS training_rows,
    count(DISTINCT t.subject_id) AS other_subjects,
    count(*) FILTER (relapsed = 'Ja') AS relapsed_rows
FROM (SELECT DISTINCT subject_id, case_id
      FROM reports SEMI JOIN cohort_members USING (subject_id)) l
JOIN outsider_outcomes t ON t.score_parent_id = l.case_id
GROUP BY ALL
