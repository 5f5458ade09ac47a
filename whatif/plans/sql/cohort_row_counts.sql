SELECT count(*) AS total_rows,
    count(*) - count(m.subject_id) AS training_rows,
    count(m.subject_id) AS scored_rows
FROM build_model_input i
LEFT JOIN (SELECT DISTINCT subject_id FROM cohort_members) m ON m.subject_id = i.subject_id
