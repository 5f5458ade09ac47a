WITH early AS (
    SELECT * FROM outcome_history WHERE recorded_at < '2024-07-01' AND COLUMNS(*) IS NOT NULL
)
SELECT feature, category, count(*) AS n_rows, min(seen_at) AS first_seen_at
FROM (SELECT false AS is_known, recorded_at AS seen_at, COLUMNS(*)::VARCHAR FROM outcome_history
      UNION ALL
      SELECT true, recorded_at, COLUMNS(*)::VARCHAR FROM early)
UNPIVOT (category FOR feature IN (
    option_id, gender, marital_status_id, residence_id, classification, theme_id, score))
GROUP BY ALL
HAVING NOT bool_or(is_known)
