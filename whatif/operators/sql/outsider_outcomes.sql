-- The usable outcomes of people outside the cohort.
SELECT * FROM usable_outcomes ANTI JOIN cohort_members USING (subject_id)
