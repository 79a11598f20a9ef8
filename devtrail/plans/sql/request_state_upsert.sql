WITH base AS (
  SELECT request_id, title, state, updated_at, closed_at FROM review_requests WHERE created_at < '2024-07'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at) = 1
), patch AS (
  SELECT request_id, state, updated_at, closed_at FROM review_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
)
SELECT coalesce(b.request_id, p.request_id) AS request_id, b.title,
       CASE WHEN p.request_id IS NOT NULL THEN p.state ELSE b.state END AS state,
       CASE WHEN p.request_id IS NOT NULL THEN p.updated_at ELSE b.updated_at END AS updated_at,
       CASE WHEN p.request_id IS NOT NULL THEN p.closed_at ELSE b.closed_at END AS closed_at
FROM base b FULL OUTER JOIN patch p ON b.request_id = p.request_id
