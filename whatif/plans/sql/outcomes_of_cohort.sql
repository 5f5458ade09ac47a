SELECT * FROM typed_history SEMI JOIN cohort_members USING (subject_id)
