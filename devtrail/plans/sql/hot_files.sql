WITH c AS (SELECT repo_name, new_path AS file, count(DISTINCT version_id) AS commits FROM file_changes GROUP BY ALL)
SELECT * FROM (
  SELECT repo_name, file, commits,
         CAST(row_number() OVER (PARTITION BY repo_name ORDER BY commits DESC, file ASC) AS INTEGER) AS rank
  FROM c
) WHERE rank <= 10
