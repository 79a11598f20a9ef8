WITH cur AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY fetched_at DESC, page_no DESC, item_no DESC) = 1
), entries AS (
  SELECT issue_id, try_cast(replace(substr(h.created, 1, 19), 'T', ' ') AS TIMESTAMP) AS t, h.items AS items, place
  FROM (SELECT issue_id, unnest(histories) AS h, generate_subscripts(histories, 1) AS place FROM cur)
), items AS (
  SELECT issue_id, t, place, unnest(items) AS i, generate_subscripts(items, 1) AS item FROM entries WHERE t IS NOT NULL
), changes AS (
  SELECT issue_id, t, coalesce(i.from_id, i.from_text) AS old FROM items WHERE i.field = 'status'
  QUALIFY row_number() OVER (PARTITION BY issue_id, t ORDER BY place DESC, item DESC) = 1
), starts AS (
  SELECT issue_id, 0 AS later, try_cast(replace(substr(created, 1, 19), 'T', ' ') AS TIMESTAMP) AS t, TIMESTAMP '0001-01-01' AS since FROM cur
  UNION ALL SELECT DISTINCT issue_id, 1, t, t FROM entries WHERE t IS NOT NULL
), versions AS (
  SELECT s.issue_id, s.later, s.t, s.since, c.project_key, CASE WHEN n.issue_id IS NULL THEN c.status ELSE n.old END AS status
  FROM starts s JOIN cur c USING (issue_id) ASOF LEFT JOIN changes n ON s.issue_id = n.issue_id AND s.since < n.t
), stays AS (
  SELECT * FROM versions WINDOW o AS (PARTITION BY issue_id ORDER BY later, since)
  QUALIFY row_number() OVER o = 1 OR lag(status) OVER o IS DISTINCT FROM status
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY later, since) AS stay FROM stays
), moves AS (
  SELECT a.project_key, a.issue_id, a.status, b.status AS next_status, epoch(b.t - a.t) / 3600.0 AS hours,
    EXISTS (SELECT 1 FROM numbered e WHERE e.issue_id = a.issue_id AND e.stay < b.stay AND e.status IS NOT DISTINCT FROM b.status) AS known
  FROM numbered a JOIN numbered b ON a.issue_id = b.issue_id AND b.stay = a.stay + 1
)
SELECT project_key, status, next_status, count(*) AS moves, count(DISTINCT issue_id) AS issues, count(*) FILTER (known) AS returns,
  quantile_disc(hours, 0.5) AS median_hours, sum(hours) AS total_hours
FROM moves GROUP BY ALL
