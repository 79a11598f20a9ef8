WITH reg AS (SELECT DISTINCT project_key, 'board' AS source FROM sprint_board),
cand AS (
  SELECT project_key, arg_min(source, r) AS source FROM (
    SELECT project_key, 1 AS r, 'tracker_issues' AS source FROM tracker_issues
    UNION ALL SELECT project_key, 2, 'vcs_commits' FROM vcs_commits
    UNION ALL SELECT project_key, 3, 'metric_settings' FROM metric_settings
    UNION ALL SELECT project_key, 4, 'health_lines' FROM health_lines
  ) WHERE project_key IS NOT NULL GROUP BY project_key
)
SELECT * FROM reg
UNION ALL SELECT * FROM cand WHERE project_key NOT IN (SELECT project_key FROM reg)
