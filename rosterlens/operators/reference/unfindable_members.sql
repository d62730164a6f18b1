SELECT DISTINCT m.user_id, m.portal_id, m.is_deleted AS membership_deleted,
       u.is_deleted AS user_deleted
FROM user_portals m JOIN users u ON u.user_id = m.user_id
WHERE m.is_deleted <> u.is_deleted
