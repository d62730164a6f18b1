SELECT portal_id, is_deleted, authorised, user_id, count(*) AS row_count
FROM user_portals
GROUP BY portal_id, is_deleted, authorised, user_id
HAVING count(*) >= 2
