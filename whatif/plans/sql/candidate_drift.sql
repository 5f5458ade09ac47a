WITH counts AS (
    SELECT feature, category, count(*) FILTER (NOT offered) AS h, count(*) FILTER (offered) AS c
    FROM (SELECT false AS offered, COLUMNS(*)::VARCHAR FROM usable_outcomes
          UNION ALL
          SELECT true, COLUMNS(*)::VARCHAR FROM scorable_candidates)
    UNPIVOT (category FOR feature IN (COLUMNS(* EXCLUDE (offered))))
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(h / nullif(sum(h) OVER w, 0) - c / nullif(sum(c) OVER w, 0)) AS gap
    FROM counts
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, count(*) FILTER (h > 0) AS history_values,
    count(*) FILTER (c > 0) AS candidate_values, sum(gap) / 2 AS distance
FROM unnest(['option_id', 'gender', 'marital_status_id', 'residence_id', 'classification',
             'theme_id', 'score', 'age']) compared(feature)
LEFT JOIN gaps USING (feature)
GROUP BY ALL
