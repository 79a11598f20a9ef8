WITH latest AS (
  SELECT *, regexp_replace(lower(trim(author_login)), '^ad\\', '') AS login
  FROM review_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
)
SELECT request_id, repo_name, author_login FROM latest
WHERE NOT (coalesce(author_type, '') = 'Bot' OR ends_with(login, '[bot]')
           OR (starts_with(trim(author_login), '[') AND contains(author_login, ']\'))
           OR (starts_with(login, '[') AND contains(login, ']\')))
