WITH past AS (
    SELECT subject_id, option_id, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases,
        first(h ORDER BY recorded_at DESC, goal_reached DESC NULLS LAST, relapsed NULLS LAST)
            AS latest
    FROM outcome_history h
    GROUP BY ALL
)
SELECT subject_id, option_id, coalesce(n_rows, 0) AS past_rows, coalesce(n_cases, 0) AS past_cases,
    latest.recorded_at AS last_recorded_at, latest.goal_reached AS last_goal_reached,
    latest.relapsed AS last_relapsed
FROM (SELECT DISTINCT subject_id, option_id FROM all_candidates)
LEFT JOIN past USING (subject_id, option_id)
