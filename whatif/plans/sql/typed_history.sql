SELECT * REPLACE (birth_date::DATE AS birth_date) FROM history_columns
