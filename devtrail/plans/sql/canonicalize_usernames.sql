WITH l AS (
  SELECT DISTINCT 'review_requests' AS source, author_login AS login FROM review_requests
  UNION SELECT 'push_events', pusher_login FROM push_events
  UNION SELECT 'review_notes', author_login FROM review_notes
)
SELECT source, login,
  trim(CASE WHEN starts_with(lower(trim(login)), 'ad\') THEN replace(lower(trim(login)), 'ad\', '')
            WHEN starts_with(lower(trim(login)), 'vstfs:///') THEN NULL
            ELSE lower(trim(login)) END) AS canonical
FROM l WHERE login IS NOT NULL
