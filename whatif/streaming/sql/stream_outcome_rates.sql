SELECT date_trunc('month', recorded_at)::DATE AS month_start, option_id, count(*) AS n_rows,
    count(*) FILTER (goal_reached = 1) AS goal_rows,
    count(*) FILTER (relapsed = 'Ja') AS relapsed_rows, avg((relapsed = 'Ja')::INT) AS relapse_rate
FROM outcome_history
WHERE option_id IS NOT NULL AND relapsed IS NOT NULL
GROUP BY ALL
