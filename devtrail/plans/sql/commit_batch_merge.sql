WITH old AS (SELECT DISTINCT repo_name, version_id, commit_date, message FROM vcs_commits WHERE commit_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
     new AS (SELECT DISTINCT repo_name, version_id, commit_date, message FROM vcs_commits WHERE commit_date >= TIMESTAMPTZ '2024-06-01 00:00:00+00')
SELECT * FROM new
UNION ALL
SELECT * FROM old o WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.repo_name = o.repo_name AND n.version_id = o.version_id)
