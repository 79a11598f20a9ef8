WITH latest AS (
  SELECT * FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), ev AS (
  SELECT split_part(lower(author_email), '@', 1) AS person, CAST(date_trunc('month', commit_date) AS DATE) AS month, 'c' AS k
  FROM (SELECT DISTINCT * FROM vcs_commits)
  UNION ALL SELECT regexp_replace(lower(trim(author_login)), '^ad\\', ''), CAST(date_trunc('month', created_at) AS DATE), 'n'
  FROM (SELECT DISTINCT * FROM review_notes)
  UNION ALL SELECT regexp_replace(lower(trim(r.reviewer)), '^ad\\', ''),
         CAST(date_trunc('month', try_strptime(substr(r.submitted_at, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS DATE), 'r'
  FROM (SELECT unnest(reviews) AS r FROM latest)
  UNION ALL SELECT regexp_replace(lower(trim(pusher_login)), '^ad\\', ''), CAST(date_trunc('month', pushed_at) AS DATE), 'p'
  FROM (SELECT DISTINCT * FROM push_events)
)
SELECT person, month, count(*) FILTER (WHERE k = 'c') AS commits, count(*) FILTER (WHERE k = 'n') AS notes,
       count(*) FILTER (WHERE k = 'r') AS reviews, count(*) FILTER (WHERE k = 'p') AS pushes
FROM ev WHERE person IS NOT NULL AND month IS NOT NULL GROUP BY ALL
