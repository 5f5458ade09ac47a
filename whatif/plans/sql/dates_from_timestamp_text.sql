SELECT update_id, birth_text, from_timestamp AS birth_date FROM dated_updates
