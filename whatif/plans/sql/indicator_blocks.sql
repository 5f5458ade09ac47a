SELECT feature, category, width, position, n_rows FROM outcome_index
