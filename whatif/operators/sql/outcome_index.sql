-- The values of the eight categories, numbered by their frequency in the history alone.
WITH counts AS (
    SELECT feature, category, count(*) AS n_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM usable_outcomes)
    UNPIVOT (category FOR feature IN (option_id, gender, marital_status_id, residence_id,
                                      classification, theme_id, score_parent_id, score))
    GROUP BY ALL
)
SELECT feature, category,
    (count(*) OVER (PARTITION BY feature))::INT AS width,
    (row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category) - 1)::INT AS position,
    n_rows
FROM counts
