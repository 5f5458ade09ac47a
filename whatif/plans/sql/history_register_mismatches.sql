WITH past AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_history)
    UNPIVOT (history_value FOR attribute IN (
        gender, birth_date, marital_status_id, residence_id, classification, theme_id))
), present(entity_id, attribute, register_value) AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM subjects)
    UNPIVOT (cell FOR attribute IN (gender, birth_date, marital_status_id, residence_id))
    UNION ALL
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM cases)
    UNPIVOT (cell FOR attribute IN (classification, theme_id))
)
SELECT past.attribute, entity_id::BIGINT AS entity_id, history_value, register_value,
    count(*) AS n_rows
FROM past JOIN present ON present.attribute = past.attribute
    AND entity_id = if(past.attribute IN ('classification', 'theme_id'), case_id, subject_id)
WHERE history_value <> register_value
GROUP BY ALL
