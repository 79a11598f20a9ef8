WITH c AS (SELECT DISTINCT ON (repo_name, version_id) repo_name, version_id, project_key, commit_date FROM vcs_commits),
s AS (
  SELECT project_key, sprint_id, start_date, end_date,
         lag(sprint_id) OVER w AS prev_id, lag(start_date) OVER w AS prev_start, lag(end_date) OVER w AS prev_end
  FROM sprint_board WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  WINDOW w AS (PARTITION BY project_key ORDER BY start_date, sprint_id)
), m AS (
  SELECT c.*, s.sprint_id, s.end_date, s.prev_id, s.prev_start, s.prev_end FROM c LEFT JOIN s
    ON s.project_key = c.project_key AND s.start_date <= c.commit_date
  QUALIFY row_number() OVER (PARTITION BY c.repo_name, c.version_id ORDER BY s.start_date DESC NULLS LAST, s.sprint_id DESC NULLS LAST) = 1
)
SELECT repo_name, version_id,
  CASE WHEN commit_date <= end_date THEN sprint_id
       WHEN prev_id IS NOT NULL AND commit_date >= prev_start AND commit_date <= prev_end THEN prev_id END AS sprint_id
FROM m
