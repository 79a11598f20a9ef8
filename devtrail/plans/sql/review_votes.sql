WITH latest AS (
  SELECT * FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), r AS (
  SELECT request_id, dialect, unnest(reviews) AS r, unnest(generate_series(1, len(reviews))) AS pos FROM latest
), h AS (
  SELECT * FROM r
  WHERE r.reviewer IS NOT NULL AND coalesce(r.reviewer_type, '') <> 'Bot' AND NOT coalesce(ends_with(r.reviewer, '[bot]'), false)
    AND NOT (starts_with(r.reviewer, '[') AND contains(r.reviewer, ']\'))
  QUALIFY row_number() OVER (PARTITION BY request_id, r.reviewer ORDER BY pos) = 1
)
SELECT request_id AS merge_request_id, r.reviewer AS reviewer,
  CAST(CASE WHEN dialect = 'tfs' THEN r.vote WHEN r.state = 'APPROVED' THEN 1 WHEN r.state = 'CHANGES_REQUESTED' THEN -1 ELSE 0 END AS INTEGER) AS vote
FROM h
