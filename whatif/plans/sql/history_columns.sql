SELECT * EXCLUDE (recorded_at) FROM outcome_history
