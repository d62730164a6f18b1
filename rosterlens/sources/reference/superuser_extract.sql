SELECT user_id, username, display_name, first_name, last_name, email, last_modified_on,
       is_deleted, created_on
FROM users WHERE is_superuser
