WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), it AS (
  SELECT issue_id, project_key, created, try_cast(replace(substr(h.created, 1, 19), 'T', ' ') AS TIMESTAMP) AS t, unnest(h.items) AS i
  FROM (SELECT issue_id, project_key, created, unnest(histories) AS h FROM cur)
), done AS (
  SELECT issue_id, project_key, min(created) AS created, min(t) AS done_at FROM it
  WHERE i.field = 'status' AND i.to_id IN ('5', '6') AND t IS NOT NULL GROUP BY ALL
)
SELECT project_key, CAST(date_trunc('month', done_at) AS DATE) AS month, count(*) AS issues,
  quantile_disc(epoch(done_at - try_cast(replace(substr(created, 1, 19), 'T', ' ') AS TIMESTAMP)) / 3600.0, 0.5) AS median_hours
FROM done GROUP BY ALL
