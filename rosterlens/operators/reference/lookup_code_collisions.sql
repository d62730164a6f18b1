SELECT lower(rtrim(list_name)) AS list_key, lower(rtrim(value)) AS value_key,
       count(*) AS entry_count,
       list_sort(coalesce(list(DISTINCT text) FILTER (WHERE text IS NOT NULL), [])) AS labels
FROM lists
GROUP BY 1, 2
HAVING count(*) >= 2
