WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
)
SELECT DISTINCT p.issue_id AS from_id, c.issue_id AS to_id
FROM cur c JOIN cur p ON c.parent_key = p.issue_key
