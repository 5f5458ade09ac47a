SELECT subject_id, birth_date::VARCHAR AS full_text, birth_date::DATE::VARCHAR AS date_text
FROM outcome_history
