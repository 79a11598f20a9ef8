WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), v AS (
  SELECT issue_id, 'issue_key' AS "column", 'pattern' AS rule FROM cur WHERE NOT coalesce(regexp_full_match(issue_key, '[A-Z][A-Z0-9]*-[0-9]+'), false)
  UNION ALL SELECT issue_id, 'created', 'pattern' FROM cur WHERE NOT coalesce(regexp_matches(created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'), false)
  UNION ALL SELECT issue_id, 'updated', 'pattern' FROM cur WHERE NOT coalesce(regexp_matches(updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}'), false)
  UNION ALL SELECT issue_id, 'story_points', 'decimal' FROM cur WHERE story_points IS NOT NULL AND NOT regexp_full_match(story_points, '-?[0-9]+(\.[0-9]+)?')
  UNION ALL SELECT issue_id, 'summary', 'required' FROM cur WHERE summary IS NULL
  UNION ALL SELECT issue_id, 'summary', 'max_length' FROM cur WHERE length(summary) > 250
  UNION ALL SELECT issue_id, 'status_category', 'enum' FROM cur WHERE NOT coalesce(status_category IN ('new', 'indeterminate', 'done'), false)
)
SELECT "column", rule, count(DISTINCT issue_id) AS violations FROM v GROUP BY ALL
