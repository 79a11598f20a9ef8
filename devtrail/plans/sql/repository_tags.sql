WITH t AS (
  SELECT DISTINCT * FROM push_events WHERE starts_with(ref_name, 'refs/tags/')
), l AS (
  SELECT *, substr(ref_name, 11) AS tag_name FROM t
  QUALIFY row_number() OVER (PARTITION BY repo_name, substr(ref_name, 11) ORDER BY pushed_at DESC, event_id DESC) = 1
)
SELECT repo_name, tag_name, new_sha AS version_id, pusher_name AS tagger, pushed_at AS tagged_date
FROM l WHERE new_sha <> repeat('0', 40)
