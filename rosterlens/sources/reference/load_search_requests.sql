SELECT DISTINCT ON (request_id) request_id, requested_at, requested_by, portal_id, search_term,
       sort_column, sort_ascending, page_index, page_size, authorised, is_deleted, superusers
FROM search_requests
