SELECT user_id, count(*) AS value_rows
FROM user_profile
WHERE user_id NOT IN (SELECT user_id FROM users)
GROUP BY user_id
