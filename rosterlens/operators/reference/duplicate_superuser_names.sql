SELECT lower(rtrim(username)) AS username_key, count(*) AS user_count
FROM users WHERE is_superuser
GROUP BY 1 HAVING count(*) >= 2
