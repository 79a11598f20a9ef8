WITH d AS (SELECT DISTINCT repo_name, version_id, parent_id, new_path FROM file_changes)
SELECT repo_name, version_id, new_path AS file,
  'https://code.example.test/' || repo_name || '/tree/' || version_id || '/' || new_path AS tree_url,
  CASE WHEN parent_id IS NOT NULL THEN 'https://code.example.test/' || repo_name || '/compare/' || parent_id || '...' || version_id END AS compare_url
FROM d
