SELECT entry_id, list_name, value, text FROM lists
