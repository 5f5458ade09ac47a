SELECT s.*, c.* FROM reports JOIN subjects s USING (subject_id) JOIN cases c USING (case_id)
