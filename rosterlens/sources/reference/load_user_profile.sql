SELECT user_id, definition_id, property_value, property_text, property_key, visibility,
       extended_visibility, last_updated_on
FROM user_profile
