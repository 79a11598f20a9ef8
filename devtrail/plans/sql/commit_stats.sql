WITH c AS (SELECT DISTINCT ON (repo_name, version_id) * FROM vcs_commits),
pp AS (
  SELECT repo_name, version_id, parent_id, count(*) AS files,
         sum(coalesce(insertions, 0)) AS ins, sum(coalesce(deletions, 0)) AS del
  FROM file_changes GROUP BY ALL
)
SELECT c.repo_name, c.version_id, CAST(coalesce(pp.ins, 0) AS BIGINT) AS insertions, CAST(coalesce(pp.del, 0) AS BIGINT) AS deletions,
       CAST(coalesce(pp.files, 0) AS BIGINT) AS files, CAST(coalesce(pp.ins, 0) + coalesce(pp.del, 0) AS BIGINT) AS lines, c.size
FROM c LEFT JOIN pp ON c.repo_name = pp.repo_name AND c.version_id = pp.version_id
  AND pp.parent_id IS NOT DISTINCT FROM c.parents[1]
