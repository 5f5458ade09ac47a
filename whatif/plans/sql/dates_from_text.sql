SELECT update_id, birth_text, from_date AS birth_date FROM dated_updates
