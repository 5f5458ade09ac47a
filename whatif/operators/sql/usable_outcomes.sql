-- The history rows without a null, with their age on the reporting date.
SELECT * FROM history_with_ages WHERE COLUMNS(*) IS NOT NULL
