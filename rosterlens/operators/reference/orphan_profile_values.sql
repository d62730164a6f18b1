SELECT up.definition_id, count(*) AS value_rows, count(DISTINCT up.user_id) AS user_count
FROM user_profile up
WHERE up.definition_id NOT IN (SELECT definition_id FROM property_definitions)
GROUP BY up.definition_id
