SELECT *, false AS is_candidate FROM history_with_ages
UNION ALL
SELECT *, (2025 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT, true
FROM all_candidates
