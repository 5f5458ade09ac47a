WITH counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), names AS (
    SELECT column_name FROM (DESCRIBE outcome_history) WHERE column_name <> 'recorded_at'
)
SELECT column_name,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (cell IS NOT NULL), 0)::BIGINT AS n_filled,
    count(cell) AS n_distinct,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM names LEFT JOIN counts USING (column_name)
GROUP BY ALL
