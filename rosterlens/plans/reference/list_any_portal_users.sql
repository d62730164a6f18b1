-- Every portal's memberships by email, one row per membership.
WITH listed AS (
  SELECT u.user_id, u.username, u.display_name, u.email, u.created_on,
         m.is_deleted, m.authorised, u.is_superuser, m.portal_id
  FROM user_portals m JOIN users u ON u.user_id = m.user_id
)
SELECT user_id, username, display_name, email, created_on, is_deleted, authorised, is_superuser, count(*) OVER () AS total_count, portal_id
FROM listed
ORDER BY lower(rtrim(email)) ASC NULLS FIRST, user_id, portal_id, is_deleted NULLS FIRST,
         authorised NULLS FIRST
LIMIT 10
