SELECT * FROM typed_history
WHERE option_id IN (SELECT option_id FROM intervention_options WHERE is_inactive = 0)
