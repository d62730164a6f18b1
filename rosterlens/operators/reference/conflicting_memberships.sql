SELECT user_id, portal_id, count(DISTINCT {'d': is_deleted, 'a': authorised}) AS flag_sets
FROM user_portals
GROUP BY user_id, portal_id
HAVING count(DISTINCT {'d': is_deleted, 'a': authorised}) > 1
