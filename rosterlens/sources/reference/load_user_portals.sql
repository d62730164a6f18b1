SELECT user_id, portal_id, is_deleted, authorised FROM user_portals
