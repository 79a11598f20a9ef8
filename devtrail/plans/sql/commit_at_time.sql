WITH p AS (SELECT DISTINCT repo_name, date_trunc('second', pushed_at) AS probe_time FROM push_events),
s AS (SELECT repo_name, date_trunc('second', commit_date) AS t, min(version_id) AS version_id FROM vcs_commits GROUP BY ALL)
SELECT p.repo_name, p.probe_time, s.version_id FROM p LEFT JOIN s ON p.repo_name = s.repo_name AND p.probe_time = s.t
