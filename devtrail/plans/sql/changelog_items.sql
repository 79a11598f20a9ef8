WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), h AS (
  SELECT issue_id, unnest(histories) AS h, unnest(generate_series(1, len(histories))) AS hpos FROM cur
), it AS (
  SELECT issue_id, hpos, h.history_id AS history_id, h.created AS created, h.author AS author,
         unnest(h.items) AS it, unnest(generate_series(1, len(h.items))) AS ipos
  FROM h
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY issue_id ORDER BY hpos, ipos) - 1 AS INTEGER) AS position FROM it
)
SELECT issue_id, history_id, position,
       try_cast(replace(substr(created, 1, 19), 'T', ' ') AS TIMESTAMP) AS changed_at, author,
       it.field AS field, coalesce(it.from_id, it.from_text) AS old_value, coalesce(it.to_id, it.to_text) AS new_value
FROM numbered
WHERE it.field IN ('status', 'priority', 'assignee', 'issuetype', 'summary', 'Story Points', 'Sprint',
                   'Attachment', 'Rank', 'Component', 'Link', 'labels', 'Flagged')
  AND try_cast(replace(substr(created, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL
