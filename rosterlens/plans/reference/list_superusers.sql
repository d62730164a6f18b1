-- All superusers by username, first page of ten.
SELECT user_id, username, display_name, email, created_on, is_deleted, true AS authorised,
       is_superuser, count(*) OVER () AS total_count
FROM users
WHERE is_superuser
ORDER BY lower(rtrim(username)) ASC NULLS FIRST, user_id
LIMIT 10
