SELECT subject_id, recorded_at,
    (year(recorded_at) - year(birth_date)
        - (strftime(recorded_at, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS age
FROM outcome_history
