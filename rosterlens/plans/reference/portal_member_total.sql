-- Rows of portal 0's authorised, undeleted listing.
SELECT count(*) AS total_count
FROM user_portals m JOIN users u ON u.user_id = m.user_id
WHERE m.portal_id = 0 AND m.authorised = true AND m.is_deleted = false
