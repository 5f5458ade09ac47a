SELECT report_id,
    coalesce(case_id >= 1, false) AS case_ok,
    coalesce(urgency >= 0 AND NOT isnan(urgency), false) AS urgency_ok,
    coalesce(length(narrative) >= 15, false) AS narrative_ok,
    coalesce(len(keywords) >= 2, false) AS keywords_ok,
    false AS urgency_integer_ok
FROM reports
