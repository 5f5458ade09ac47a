SELECT *, false AS is_candidate FROM usable_outcomes
UNION ALL
SELECT *, true FROM scorable_candidates SEMI JOIN cohort_members USING (subject_id)
