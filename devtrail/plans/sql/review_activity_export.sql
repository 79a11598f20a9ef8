WITH l AS (
  SELECT * FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), t AS (
  SELECT *, CAST(strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS c,
            try_strptime(substr(updated_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS u,
            try_strptime(substr(closed_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS cl
  FROM l
)
SELECT repo_name, request_id AS id, title,
  CASE WHEN dialect = 'github' AND coalesce(merged, false) AND state = 'closed' THEN 'merged' ELSE state END AS status,
  source_branch, target_branch,
  sha256('s4lt' || regexp_replace(lower(trim(author_login)), '^ad\\', '') || 'p3pp3r') AS author,
  sha256('s4lt' || regexp_replace(lower(trim(assignee_login)), '^ad\\', '') || 'p3pp3r') AS assignee,
  CAST(CASE dialect WHEN 'gitlab' THEN upvotes
       WHEN 'github' THEN len(list_filter(reviews, lambda r: r.state = 'APPROVED'))
       WHEN 'tfs' THEN len(list_filter(reviews, lambda r: r.vote > 0)) END AS INTEGER) AS upvotes,
  CAST(CASE dialect WHEN 'gitlab' THEN downvotes
       WHEN 'github' THEN len(list_filter(reviews, lambda r: r.state = 'CHANGES_REQUESTED'))
       WHEN 'tfs' THEN len(list_filter(reviews, lambda r: r.vote < 0)) END AS INTEGER) AS downvotes,
  c AS created_at,
  CASE dialect WHEN 'github' THEN coalesce(u, c) WHEN 'tfs' THEN coalesce(cl, c) ELSE u END AS updated_at
FROM t
