SELECT DISTINCT update_id, from_date, from_timestamp,
    coalesce(from_date, from_timestamp)::VARCHAR AS standard_text
FROM dated_updates
