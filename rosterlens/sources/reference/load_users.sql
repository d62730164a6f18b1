SELECT user_id, username, display_name, email, first_name, last_name, is_superuser,
       is_deleted, created_on, last_modified_on
FROM users
