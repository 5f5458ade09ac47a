SELECT * FROM reported_cases
WHERE marital_status_id IS NOT NULL AND residence_id IS NOT NULL AND theme_id IS NOT NULL
