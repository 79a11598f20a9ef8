WITH m AS (
  SELECT *, CAST(date_trunc('week', "end" AT TIME ZONE 'UTC') AS DATE) AS week FROM quality_measurements
), last AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY project_key, week, metric_uuid ORDER BY "end" DESC, measurement_id DESC) = 1
)
SELECT project_key, week, count(*) AS metrics,
  count(*) FILTER (WHERE (CASE WHEN scale IS NULL OR scale = 'count' THEN count_status ELSE percentage_status END) = 'target_met') AS met,
  count(*) FILTER (WHERE (CASE WHEN scale IS NULL OR scale = 'count' THEN count_status ELSE percentage_status END) = 'target_met') / count(*) AS share
FROM last GROUP BY project_key, week
