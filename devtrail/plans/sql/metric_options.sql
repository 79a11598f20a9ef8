WITH s AS (
  SELECT * FROM metric_settings
  QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY report_uuid)
), j AS (
  SELECT s.*, t.target AS tt, t.near_target AS tn,
    (coalesce(s.comment, '') = '' AND coalesce(s.debt_target, '') = '' AND s.direction IS NULL
     AND (CASE WHEN s.target = '' THEN '0' ELSE s.target END) IS NOT DISTINCT FROM (CASE WHEN t.target = '' THEN '0' ELSE t.target END)
     AND s.near_target IS NOT DISTINCT FROM t.near_target) AS is_default
  FROM s LEFT JOIN metric_types t ON s.metric_type = t.metric_type
)
SELECT metric_uuid, report_uuid, subject_name, scale, source_count AS sources, is_default,
       CASE WHEN NOT is_default THEN target END AS target,
       CASE WHEN NOT is_default THEN near_target END AS low_target,
       CAST(CASE WHEN NOT is_default THEN (CASE WHEN direction = '>' THEN 1 WHEN direction = '<' THEN -1 END) END AS INTEGER) AS direction
FROM j
