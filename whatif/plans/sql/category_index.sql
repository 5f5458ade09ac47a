WITH counts AS (
    SELECT feature, category, count(*) AS n_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM build_model_input)
    UNPIVOT (category FOR feature IN (option_id, gender, marital_status_id, residence_id,
                                      classification, theme_id, score_parent_id, score))
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) - 1)::INT
        AS category_index,
    (row_number() OVER (ORDER BY
        list_position(['option_id', 'gender', 'marital_status_id', 'residence_id', 'classification',
                       'theme_id', 'score_parent_id', 'score'], feature),
        n_rows DESC, category) - 1)::INT AS vector_pos
FROM counts
