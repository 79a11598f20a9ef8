WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), d AS (
  SELECT 'issuetype' AS dimension, issuetype AS id, issuetype_name AS name, CAST(NULL AS VARCHAR) AS category, fetched_at, page_no, item_no FROM cur
  UNION ALL SELECT 'status', status, status_name, status_category, fetched_at, page_no, item_no FROM cur
  UNION ALL SELECT 'priority', priority, NULL, NULL, fetched_at, page_no, item_no FROM cur
)
SELECT dimension, id, name, category FROM d WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY fetched_at, page_no, item_no) = 1
