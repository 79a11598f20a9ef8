WITH c AS (SELECT DISTINCT ON (repo_name, version_id) * FROM vcs_commits),
cur AS (
  SELECT repo_name, version_id AS head, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS cursor FROM c
  WHERE commit_date < TIMESTAMPTZ '2024-10-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY commit_date DESC, version_id DESC) = 1
), now AS (
  SELECT repo_name, version_id AS now_head FROM c
  QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY commit_date DESC, version_id DESC) = 1
), lp AS (SELECT repo_name, max(pushed_at) AS last_push FROM push_events GROUP BY ALL),
repos AS (SELECT repo_name FROM vcs_commits UNION SELECT repo_name FROM push_events),
r AS (
  SELECT repos.repo_name,
    CASE WHEN cur.cursor IS NULL THEN 'new' WHEN now.now_head IS DISTINCT FROM cur.head THEN 'moved'
         WHEN lp.last_push > cur.cursor THEN 'activity' END AS reason
  FROM repos LEFT JOIN cur USING (repo_name) LEFT JOIN now USING (repo_name) LEFT JOIN lp USING (repo_name)
)
SELECT repo_name, reason IS NOT NULL AS stale, reason FROM r
