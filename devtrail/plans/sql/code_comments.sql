WITH n AS (
  SELECT DISTINCT * FROM review_notes WHERE file_path IS NOT NULL
), k AS (
  SELECT * FROM n
  WHERE NOT (dialect = 'github' AND (coalesce(author_type, '') = 'Bot' OR coalesce(ends_with(author_login, '[bot]'), false)))
    AND NOT (dialect = 'tfs' AND (coalesce(thread_deleted, false) OR coalesce(comment_deleted, false)
                                  OR (starts_with(author_login, '[') AND contains(author_login, ']\'))))
)
SELECT DISTINCT request_id AS merge_request_id, thread_id, note_id, file_path AS file, line,
  CASE WHEN dialect <> 'github' THEN 'new'
       WHEN diff_hunk IS NULL THEN NULL
       WHEN starts_with(list_last(string_split(regexp_replace(diff_hunk, '\n+$', ''), chr(10))), '+') THEN 'new'
       WHEN starts_with(list_last(string_split(regexp_replace(diff_hunk, '\n+$', ''), chr(10))), '-') THEN 'old'
       ELSE 'context' END AS line_type,
  CASE WHEN dialect = 'tfs' THEN author_display ELSE author_login END AS author, created_at
FROM k
