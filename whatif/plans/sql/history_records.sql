SELECT json_merge_patch('{}', to_json(h))::VARCHAR AS record FROM typed_history h
