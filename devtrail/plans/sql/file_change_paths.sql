SELECT repo_name, version_id, parent_id,
  CASE WHEN change_type = 'D' THEN coalesce(old_path, new_path) ELSE new_path END AS file, change_type,
  CAST(coalesce(insertions, 0) AS BIGINT) AS insertions, CAST(coalesce(deletions, 0) AS BIGINT) AS deletions,
  CAST(coalesce(blob_size, 0) AS BIGINT) AS size
FROM file_changes WHERE numstat_path IS NOT NULL
