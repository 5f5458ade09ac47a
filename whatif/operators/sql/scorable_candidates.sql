-- The candidates without a null, with their age on the reporting date.
SELECT * EXCLUDE (is_candidate)
FROM history_and_candidates
WHERE is_candidate AND COLUMNS(*) IS NOT NULL
