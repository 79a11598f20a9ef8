WITH c AS (SELECT DISTINCT ON (repo_name, version_id) * FROM vcs_commits),
t AS (SELECT DISTINCT repo_name, version_id FROM file_changes
      WHERE starts_with(new_path, 'src/') OR coalesce(starts_with(old_path, 'src/'), false))
SELECT * FROM (
  SELECT c.repo_name, c.version_id,
         CAST(row_number() OVER (PARTITION BY c.repo_name ORDER BY c.commit_date DESC, c.version_id DESC) AS INTEGER) AS rank,
         c.commit_date
  FROM c SEMI JOIN t ON c.repo_name = t.repo_name AND c.version_id = t.version_id
) WHERE rank <= 10
