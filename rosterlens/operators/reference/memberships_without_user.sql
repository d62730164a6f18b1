SELECT user_id, portal_id, count(*) AS membership_rows
FROM user_portals
WHERE user_id NOT IN (SELECT user_id FROM users)
GROUP BY user_id, portal_id
