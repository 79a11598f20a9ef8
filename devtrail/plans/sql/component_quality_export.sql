WITH metrics AS (
  SELECT substring(name, 8) AS metric, m.metric.value_type AS kind, m.metric.direction AS direction
  FROM config_entries m WHERE name LIKE 'metric/%' AND m.metric.qualitative AND coalesce(m.metric.hidden, false) = false
), conditions AS (
  SELECT substring(name, 6) AS gate, unnest(g.gate.conditions) AS c, generate_subscripts(g.gate.conditions, 1) AS place
  FROM config_entries g WHERE name LIKE 'gate/%' AND coalesce(g.gate.is_default, false) = false
), lasting AS (
  SELECT gate, c.metric AS metric, c.error AS error FROM conditions QUALIFY row_number() OVER (PARTITION BY gate, c.metric ORDER BY place DESC) = 1
), components AS (
  SELECT substring(name, 11) AS component, project_key, c.component.gate AS gate FROM config_entries c WHERE name LIKE 'component/%'
), valued AS (
  SELECT a.measure_id, c.project_key, a.metric || '_' || a.component AS name, m.kind,
    CASE WHEN m.kind IN ('WORK_DUR', 'RATING') THEN -1 WHEN m.direction = 1 THEN 1 ELSE -1 END AS direction,
    CASE WHEN isfinite(try_cast(l.error AS double)) THEN try_cast(l.error AS double) END AS target, try_cast(a.value AS double) AS value, a.measured_at
  FROM analysis_measures a JOIN components c USING (component) JOIN metrics m USING (metric) LEFT JOIN lasting l ON l.gate = c.gate AND l.metric = a.metric
  WHERE a.metric NOT LIKE 'new\_%' ESCAPE '\' AND isfinite(try_cast(a.value AS double))
)
SELECT measure_id, project_key, name,
  CASE coalesce(kind, 'INT') WHEN 'INT' THEN 'count' WHEN 'PERCENT' THEN 'percentage' WHEN 'WORK_DUR' THEN 'duration' WHEN 'RATING' THEN 'rating' END AS scale,
  direction, target, value,
  CASE WHEN target IS NULL THEN 'grey' WHEN (kind = 'WORK_DUR' AND value = 0) OR (kind = 'RATING' AND value = 1) THEN 'perfect'
    WHEN direction * value >= direction * target THEN 'green' ELSE 'red' END AS category, measured_at
FROM valued
