WITH issues AS (
  SELECT DISTINCT issue_id, issue_key FROM tracker_issues QUALIFY rank() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC) = 1
), named AS (
  SELECT i.issue_id, c.* FROM issues i JOIN vcs_commits c
  ON contains(c.message, i.issue_key) AND regexp_matches(c.message, '(^|[^A-Za-z0-9])' || i.issue_key || '($|[^A-Za-z0-9])')
), made AS (
  SELECT issue_id, count(DISTINCT (repo_name, version_id)) AS commits, count(DISTINCT repo_name) AS repositories,
    count(DISTINCT lower(author_email)) AS developers, min(commit_date) AS first_commit, max(commit_date) AS last_commit
  FROM named GROUP BY issue_id
), latest AS (
  SELECT * FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), asked AS (
  SELECT issue_id, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (CASE dialect WHEN 'github' THEN merged WHEN 'gitlab' THEN state = 'merged' WHEN 'tfs' THEN state = 'completed' END) AS merged
  FROM issues i JOIN latest r ON regexp_matches(r.title, '(^|[^A-Za-z0-9])' || i.issue_key || '($|[^A-Za-z0-9])')
    OR regexp_matches(r.source_branch, '(^|[^A-Za-z0-9])' || i.issue_key || '($|[^A-Za-z0-9])')
  GROUP BY issue_id
)
SELECT issue_id, issue_key, coalesce(commits, 0), coalesce(repositories, 0), coalesce(developers, 0), first_commit, last_commit,
  coalesce(requests, 0), coalesce(a.merged, 0)
FROM issues LEFT JOIN made USING (issue_id) LEFT JOIN asked a USING (issue_id)
