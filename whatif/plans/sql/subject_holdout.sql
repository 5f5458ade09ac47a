SELECT *, CASE WHEN subject_id = 6 THEN 'score' ELSE 'train' END AS side
FROM typed_history
WHERE subject_id IS NOT NULL
