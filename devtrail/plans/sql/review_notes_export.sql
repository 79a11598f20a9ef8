WITH n AS (
  SELECT DISTINCT * FROM review_notes WHERE file_path IS NULL
), k AS (
  SELECT * FROM n
  WHERE NOT (dialect = 'github' AND (coalesce(author_type, '') = 'Bot' OR coalesce(ends_with(author_login, '[bot]'), false)))
    AND NOT (dialect = 'tfs' AND (coalesce(thread_deleted, false) OR coalesce(comment_deleted, false)
                                  OR (starts_with(author_login, '[') AND contains(author_login, ']\'))))
), r AS (SELECT DISTINCT request_id, repo_name FROM review_requests),
o AS (
  SELECT DISTINCT r.repo_name, k.request_id AS merge_request_id, thread_id, note_id, parent_id,
    CASE WHEN dialect = 'tfs' THEN author_display ELSE author_login END AS author, body AS comment,
    created_at, updated_at, dialect
  FROM k LEFT JOIN r ON k.request_id = r.request_id
)
SELECT repo_name, merge_request_id, thread_id, note_id, parent_id, author, comment, created_at, updated_at
FROM o QUALIFY row_number() OVER (PARTITION BY dialect, merge_request_id, thread_id, note_id
                                  ORDER BY created_at, updated_at, comment, author, parent_id) = 1
