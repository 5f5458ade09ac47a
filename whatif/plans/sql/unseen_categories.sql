WITH cells AS (
    SELECT * FROM (
        SELECT is_candidate AS offered, COLUMNS(*)::VARCHAR FROM build_model_input
        WHERE is_candidate OR subject_id IN (SELECT subject_id FROM outsider_outcomes))
    UNPIVOT (category FOR feature IN (option_id, gender, marital_status_id, residence_id,
                                      classification, theme_id, score_parent_id, score))
)
SELECT feature, category, count(*) AS n_candidates, count(DISTINCT subject_id) AS n_subjects
FROM cells
GROUP BY ALL
HAVING bool_and(offered)
