WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), bugs AS (
  SELECT issue_id, issue_key, timezone('UTC', strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z')) AS reported FROM cur WHERE issuetype = '1'
), commits AS (
  SELECT DISTINCT repo_name, version_id, message, timezone('UTC', CAST(commit_date AS TIMESTAMPTZ)) AS made FROM vcs_commits WHERE coalesce(len(parents), 0) <= 1
), edits AS (
  SELECT DISTINCT repo_name, version_id, made, new_path FROM commits JOIN file_changes USING (repo_name, version_id)
), fixes AS (
  SELECT issue_id, reported, e.repo_name, e.version_id AS fix, e.made, new_path
  FROM bugs b JOIN commits c ON contains(message, issue_key) AND regexp_matches(message, '(^|[^A-Za-z0-9])' || issue_key || '($|[^A-Za-z0-9])')
  JOIN edits e ON e.repo_name = c.repo_name AND e.version_id = c.version_id
)
SELECT issue_id, f.repo_name, fix, f.new_path AS file, max_by(e.version_id, (e.made, e.version_id)) AS suspect, epoch(any_value(reported) - max(e.made)) / 3600.0 AS hours
FROM fixes f LEFT JOIN edits e ON e.repo_name = f.repo_name AND e.new_path = f.new_path AND (e.made, e.version_id) < (f.made, f.fix) AND e.made < reported
GROUP BY issue_id, f.repo_name, fix, f.new_path
