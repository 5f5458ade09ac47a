SELECT option_id, goal_reached, coalesce(is_inactive = 0, false) AS is_active,
    count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects,
    count(*) FILTER (relapsed = 'Ja') AS relapsed_rows, avg((relapsed = 'Ja')::INT) AS relapse_rate
FROM outcome_history LEFT JOIN intervention_options USING (option_id)
WHERE option_id IS NOT NULL AND goal_reached IS NOT NULL AND relapsed IS NOT NULL
GROUP BY ALL
