WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), r AS (
  SELECT fetched_at, page_no, item_no, unnest(fix_versions) AS v, unnest(generate_series(1, len(fix_versions))) AS pos
  FROM cur
)
SELECT v.id AS release_id, v.name AS name, CAST(CASE WHEN v.released THEN 1 ELSE -1 END AS INTEGER) AS released
FROM r WHERE v.id IS NOT NULL AND v.name IS NOT NULL AND v.released IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY fetched_at, page_no, item_no, pos) = 1
