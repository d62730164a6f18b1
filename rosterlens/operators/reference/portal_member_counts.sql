SELECT m.portal_id, m.is_deleted, m.authorised, count(*) AS member_rows,
       CAST(sum(CASE WHEN u.is_superuser THEN 1 ELSE 0 END) AS BIGINT) AS superuser_rows
FROM user_portals m JOIN users u ON u.user_id = m.user_id
GROUP BY m.portal_id, m.is_deleted, m.authorised
