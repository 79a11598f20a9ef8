WITH m AS (
  SELECT *, coalesce(scale, 'count') AS s,
    CASE coalesce(scale, 'count') WHEN 'count' THEN count_value WHEN 'percentage' THEN percentage_value END AS raw,
    CASE coalesce(scale, 'count') WHEN 'count' THEN count_status WHEN 'percentage' THEN percentage_status END AS st
  FROM quality_measurements WHERE "end" > TIMESTAMPTZ '2024-06-30 00:00:00+00'
)
SELECT measurement_id, metric_uuid,
  CAST(CASE WHEN s NOT IN ('count', 'percentage') OR raw IS NULL THEN -1 ELSE CAST(trim(raw) AS BIGINT) END AS BIGINT) AS value,
  CASE WHEN s NOT IN ('count', 'percentage') THEN 'unknown' ELSE coalesce(st, 'unknown') END AS status,
  "end" AS date, start AS since_date
FROM m
WHERE s NOT IN ('count', 'percentage') OR raw IS NULL OR regexp_full_match(raw, '\s*[+-]?[0-9]+\s*')
