WITH m AS (
  SELECT *, CAST(trim(count_value) AS BIGINT) AS value FROM quality_measurements
  WHERE regexp_full_match(count_value, '\s*[+-]?[0-9]+\s*')
), rep AS (SELECT DISTINCT metric_uuid, report_uuid FROM metric_settings),
snaps AS (SELECT DISTINCT report_uuid, snapshot_at FROM metric_settings),
as_of AS (
  SELECT m.*, rep.report_uuid,
    (SELECT max(s.snapshot_at) FROM snaps s WHERE s.report_uuid = rep.report_uuid AND s.snapshot_at <= m."end") AS snap
  FROM m LEFT JOIN rep ON m.metric_uuid = rep.metric_uuid
), named AS (
  SELECT metric_uuid, metric_type AS n_type, subject_name AS n_subject FROM metric_settings
  QUALIFY row_number() OVER (PARTITION BY metric_uuid ORDER BY snapshot_at DESC, setting_id DESC) = 1
), j AS (
  SELECT a.measurement_id, a.value, a."end", s.setting_id, s.metric_type, s.subject_name, s.target,
         coalesce(s.direction, t.direction) AS dir, nm.n_type, nm.n_subject
  FROM as_of a
  LEFT JOIN metric_settings s ON s.report_uuid = a.report_uuid AND s.snapshot_at = a.snap AND s.metric_uuid = a.metric_uuid
  LEFT JOIN metric_types t ON t.metric_type = s.metric_type
  LEFT JOIN named nm ON nm.metric_uuid = a.metric_uuid
)
SELECT measurement_id,
  CASE WHEN coalesce(metric_type, n_type) IS NULL AND coalesce(subject_name, n_subject) IS NULL THEN ''
       ELSE concat_ws('_', coalesce(metric_type, n_type), coalesce(subject_name, n_subject)) END AS name,
  value,
  CASE WHEN setting_id IS NULL OR try_cast(target AS DOUBLE) IS NULL THEN 'grey'
       WHEN value = 0 AND dir = '<' THEN 'perfect'
       WHEN dir = '<' AND value <= try_cast(target AS DOUBLE) THEN 'green'
       WHEN dir = '>' AND value >= try_cast(target AS DOUBLE) THEN 'green'
       ELSE 'red' END AS category,
  "end" AS date
FROM j
