SELECT request_id, state, updated_at, fetched_at FROM review_requests
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
