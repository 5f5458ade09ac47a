SELECT subject_id, birth_date,
    (2025 - year(birth_date) - (strftime(birth_date, '%m%d') > '0228')::INT)::INT AS age
FROM subjects
