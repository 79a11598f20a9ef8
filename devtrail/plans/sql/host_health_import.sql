WITH p AS (
  SELECT line_id, project_key, unnest(try_cast(payload AS JSON[])) AS c FROM health_lines WHERE json_valid(payload)
)
SELECT line_id, project_key, c->>'name' AS name, make_timestamp(CAST(c->'lastCheck'->>'time' AS BIGINT) * 1000) AS checked_time,
  CAST(c->>'isOk' AS BOOLEAN) AS ok,
  coalesce(try_cast(c->'details'->>'usedIps' AS DOUBLE), try_cast(c->'details'->>'used' AS DOUBLE),
           try_cast(c->'details'->'loadavg'->>'15' AS DOUBLE), try_cast(c->'details'->>'time' AS DOUBLE)) AS value,
  coalesce(try_cast(c->'details'->>'totalIps' AS DOUBLE), try_cast(c->'details'->>'total' AS DOUBLE)) AS max
FROM p
