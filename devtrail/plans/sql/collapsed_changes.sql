WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), h AS (
  SELECT issue_id, unnest(histories) AS h, unnest(generate_series(1, len(histories))) AS hpos FROM cur
), e AS (
  SELECT issue_id, hpos, h.author AS author, try_cast(replace(substr(h.created, 1, 19), 'T', ' ') AS TIMESTAMP) AS t, h.items AS items
  FROM h
), every_item AS (
  SELECT issue_id, hpos, t, unnest(items) AS i, unnest(generate_series(1, len(items))) AS ipos FROM e WHERE t IS NOT NULL
), it AS (
  SELECT * FROM every_item WHERE i.field IN ('status', 'priority', 'assignee', 'issuetype', 'summary', 'Story Points', 'Sprint',
    'Attachment', 'Rank', 'Component', 'Link', 'labels', 'Flagged')
), last_author AS (
  SELECT it.issue_id, it.t, arg_max(e.author, hpos) AS author FROM it JOIN e USING (issue_id, hpos) GROUP BY ALL
), f AS (
  SELECT issue_id, t,
    bool_or(i.field = 'status') AS status_touched, arg_max(coalesce(i.from_id, i.from_text), hpos * 100000 + ipos) FILTER (WHERE i.field = 'status') AS status_old,
    bool_or(i.field = 'priority') AS priority_touched, arg_max(coalesce(i.from_id, i.from_text), hpos * 100000 + ipos) FILTER (WHERE i.field = 'priority') AS priority_old,
    bool_or(i.field = 'assignee') AS assignee_touched, arg_max(coalesce(i.from_id, i.from_text), hpos * 100000 + ipos) FILTER (WHERE i.field = 'assignee') AS assignee_old,
    bool_or(i.field = 'Story Points') AS points_touched, arg_max(coalesce(i.from_id, i.from_text), hpos * 100000 + ipos) FILTER (WHERE i.field = 'Story Points') AS points_old,
    bool_or(i.field = 'Sprint') AS sprint_touched, arg_max(coalesce(i.from_id, i.from_text), hpos * 100000 + ipos) FILTER (WHERE i.field = 'Sprint') AS sprint_old
  FROM it GROUP BY ALL
)
SELECT a.issue_id, a.t AS changed_at, a.author,
  coalesce(status_touched, false), status_old, coalesce(priority_touched, false), priority_old,
  coalesce(assignee_touched, false), assignee_old, coalesce(points_touched, false), points_old,
  coalesce(sprint_touched, false), sprint_old
FROM last_author a LEFT JOIN f ON a.issue_id = f.issue_id AND a.t = f.t
