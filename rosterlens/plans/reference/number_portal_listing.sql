-- Portal 0's listing by display name, every row numbered.
WITH listed AS (
  SELECT u.user_id, u.username, u.display_name, u.email, u.created_on,
         m.is_deleted, m.authorised, u.is_superuser
  FROM user_portals m JOIN users u ON u.user_id = m.user_id
  WHERE m.portal_id = 0
)
SELECT row_number() OVER (ORDER BY lower(rtrim(display_name)) ASC NULLS FIRST, user_id, is_deleted NULLS FIRST, authorised NULLS FIRST) AS row_number, user_id, username, display_name, email, created_on, is_deleted, authorised, is_superuser
FROM listed
