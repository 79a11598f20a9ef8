WITH p AS (
  SELECT project_key, unnest(try_cast(payload AS JSON[])) AS c FROM health_lines WHERE json_valid(payload)
), r AS (
  SELECT project_key, c->>'name' AS name, make_timestamp(CAST(c->'lastCheck'->>'time' AS BIGINT) * 1000) AS checked_time,
    CAST(c->>'isOk' AS BOOLEAN) AS ok,
    coalesce(try_cast(c->'details'->>'usedIps' AS DOUBLE), try_cast(c->'details'->>'used' AS DOUBLE),
             try_cast(c->'details'->'loadavg'->>'15' AS DOUBLE), try_cast(c->'details'->>'time' AS DOUBLE)) AS value
  FROM p
)
SELECT project_key, name, date_trunc('hour', checked_time) AS hour, count(*) AS checks,
       count(*) FILTER (WHERE ok = false) AS failures, avg(value) AS mean_value
FROM r GROUP BY ALL
