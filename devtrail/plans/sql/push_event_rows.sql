WITH p AS (SELECT DISTINCT * FROM push_events WHERE NOT coalesce(starts_with(pusher_login, 'vstfs:///'), false))
SELECT event_id, repo_name,
  CASE WHEN new_sha = repeat('0', 40) AND old_sha <> repeat('0', 40) THEN old_sha ELSE new_sha END AS version_id,
  CASE WHEN old_sha = repeat('0', 40) THEN 'pushed new' WHEN new_sha = repeat('0', 40) THEN 'deleted' ELSE 'pushed to' END AS action,
  CASE WHEN starts_with(ref_name, 'refs/tags/') THEN 'tag' ELSE 'branch' END AS kind,
  regexp_replace(ref_name, '^refs/(heads|tags)/', '') AS ref, pusher_name AS "user", pushed_at AS date
FROM p
