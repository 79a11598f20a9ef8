WITH proj AS (SELECT DISTINCT repo_name, project_key FROM vcs_commits),
req AS (SELECT DISTINCT request_id, repo_name FROM review_requests),
p AS (
  SELECT project_key, CAST(date_trunc('month', commit_date) AS DATE) AS month, lower(trim(author_email)) AS person FROM vcs_commits
  UNION ALL
  SELECT proj.project_key, CAST(date_trunc('month', n.created_at) AS DATE), regexp_replace(n.author_login, '^AD\\', '')
  FROM review_notes n JOIN req ON n.request_id = req.request_id JOIN proj ON req.repo_name = proj.repo_name
  UNION ALL
  SELECT proj.project_key, CAST(date_trunc('month', pushed_at) AS DATE), regexp_replace(pusher_login, '^AD\\', '')
  FROM push_events e JOIN proj ON e.repo_name = proj.repo_name
)
SELECT project_key, month, count(DISTINCT person) AS contributors FROM p WHERE person IS NOT NULL GROUP BY ALL
