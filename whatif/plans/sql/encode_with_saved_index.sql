WITH cells AS (
    SELECT * FROM (
        SELECT struct_pack(subject_id, case_id, score, option_id) AS id, COLUMNS(*)::VARCHAR
        FROM scorable_candidates)
    UNPIVOT (category FOR feature IN (
        option_id, gender, marital_status_id, residence_id, classification, theme_id, score))
), numbered AS (
    SELECT id, feature, position IS NULL AS unseen,
        coalesce(position, (SELECT count(*) FROM outcome_index i WHERE i.feature = c.feature))::INT
            AS n
    FROM cells c LEFT JOIN outcome_index USING (feature, category)
)
SELECT id.subject_id, id.case_id, id.score, id.option_id,
    max(n) FILTER (feature = 'option_id') AS option_index,
    max(n) FILTER (feature = 'gender') AS gender_index,
    max(n) FILTER (feature = 'marital_status_id') AS marital_index,
    max(n) FILTER (feature = 'residence_id') AS residence_index,
    max(n) FILTER (feature = 'classification') AS classification_index,
    max(n) FILTER (feature = 'theme_id') AS theme_index,
    max(n) FILTER (feature = 'score') AS score_index,
    (count(*) FILTER (unseen))::INT AS n_unseen
FROM numbered
GROUP BY ALL
