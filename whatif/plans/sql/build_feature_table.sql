SELECT subject_id, case_id, option_id, is_candidate,
    a.vector_pos AS option_pos, b.vector_pos AS gender_pos, c.vector_pos AS marital_pos,
    d.vector_pos AS residence_pos, e.vector_pos AS classification_pos, f.vector_pos AS theme_pos,
    g.vector_pos AS parent_pos, h.vector_pos AS score_pos, goal_reached, age,
    (SELECT count(*) + 2 FROM category_index)::INT AS width, l.label_index
FROM build_model_input
JOIN category_index a ON a.feature = 'option_id' AND a.category = option_id::VARCHAR
JOIN category_index b ON b.feature = 'gender' AND b.category = gender
JOIN category_index c ON c.feature = 'marital_status_id' AND c.category = marital_status_id::VARCHAR
JOIN category_index d ON d.feature = 'residence_id' AND d.category = residence_id::VARCHAR
JOIN category_index e ON e.feature = 'classification' AND e.category = classification
JOIN category_index f ON f.feature = 'theme_id' AND f.category = theme_id::VARCHAR
JOIN category_index g ON g.feature = 'score_parent_id' AND g.category = score_parent_id::VARCHAR
JOIN category_index h ON h.feature = 'score' AND h.category = score::VARCHAR
JOIN label_index l USING (relapsed)
