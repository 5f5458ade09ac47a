WITH counts AS (
    SELECT relapsed,
        count(*) FILTER (NOT is_candidate) AS history_rows,
        count(*) FILTER (is_candidate) AS candidate_rows
    FROM build_model_input
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (ORDER BY history_rows + candidate_rows DESC, relapsed) - 1)::INT
        AS label_index,
    CASE WHEN history_rows > 0
         THEN (row_number() OVER (ORDER BY history_rows DESC, relapsed) - 1)::INT END
        AS history_index
FROM counts
