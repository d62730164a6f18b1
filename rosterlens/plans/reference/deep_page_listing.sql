-- The middle page of portal 0's listing by display name.
WITH listed AS (
  SELECT u.user_id, u.username, u.display_name, u.email, u.created_on,
         m.is_deleted, m.authorised, u.is_superuser
  FROM user_portals m JOIN users u ON u.user_id = m.user_id
  WHERE m.portal_id = 0
),
numbered AS (
  SELECT row_number() OVER (ORDER BY lower(rtrim(display_name)) ASC NULLS FIRST, user_id, is_deleted NULLS FIRST, authorised NULLS FIRST) AS rn, user_id, username, display_name, email, created_on, is_deleted, authorised, is_superuser,
         count(*) OVER () AS total_count
  FROM listed
)
SELECT user_id, username, display_name, email, created_on, is_deleted, authorised, is_superuser, total_count
FROM numbered
WHERE rn BETWEEN (total_count // 20) * 10 + 1 AND (total_count // 20) * 10 + 10
ORDER BY rn
