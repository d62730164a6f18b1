-- Branch, normalised term and sort, and page validity of every request.
WITH requests AS (
  SELECT DISTINCT ON (request_id) * FROM search_requests
),
normal AS (
  SELECT request_id, superusers, sort_column, page_index, page_size,
         CASE WHEN rtrim(substr(search_term, 1, 99)) <> '' THEN substr(search_term, 1, 99) END AS term
  FROM requests
)
SELECT request_id,
       CASE WHEN superusers = true AND term IS NULL THEN 'list_superusers'
            WHEN superusers = true THEN 'search_superusers'
            WHEN term IS NULL THEN 'list_portal_users'
            ELSE 'search_portal_users' END AS branch,
       term,
       CASE WHEN sort_column IS NULL OR rtrim(sort_column) = '' THEN 'Priority'
            WHEN lower(rtrim(sort_column)) = 'joined' THEN 'Joined'
            WHEN lower(rtrim(sort_column)) = 'email' THEN 'Email'
            WHEN lower(rtrim(sort_column)) = 'displayname' THEN 'DisplayName'
            WHEN lower(rtrim(sort_column)) = 'username' THEN 'UserName'
            WHEN lower(rtrim(sort_column)) = 'priority' THEN 'Priority'
            WHEN lower(rtrim(sort_column)) = 'modified' THEN 'Modified' END AS sort_key,
       (page_index IS NULL OR page_index < 0 OR page_size IS NULL OR page_size <= 0) AS empty_page
FROM normal
