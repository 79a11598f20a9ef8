WITH listed AS (
  SELECT job_id, project_key, unnest(builds) AS b, generate_subscripts(builds, 1) AS place FROM ci_jobs
), once AS (
  SELECT job_id, project_key, b FROM listed WHERE b.number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id, b.number ORDER BY place) = 1
), ended AS (
  SELECT job_id, project_key, b.branch AS branch, b.number AS number, b.result AS result, b.started_ms AS started, b.duration_ms AS duration
  FROM once WHERE NOT coalesce(b.building, false) AND b.result IN ('SUCCESS', 'UNSTABLE', 'FAILURE')
), ordered AS (
  SELECT *, lag(result) OVER (PARTITION BY job_id, branch ORDER BY number) AS earlier FROM ended
), broken AS (
  SELECT o.*, (SELECT min(number) FROM ended e WHERE e.job_id = o.job_id AND e.branch IS NOT DISTINCT FROM o.branch AND e.number > o.number AND e.result = 'SUCCESS') AS fixed
  FROM ordered o WHERE result <> 'SUCCESS' AND coalesce(earlier, 'SUCCESS') = 'SUCCESS'
)
SELECT x.job_id, x.branch, x.number AS broken_build, x.fixed AS fixed_build,
  (SELECT count(*) FROM ended e WHERE e.job_id = x.job_id AND e.branch IS NOT DISTINCT FROM x.branch AND e.number >= x.number AND (x.fixed IS NULL OR e.number < x.fixed)) AS failed_builds,
  make_timestamp(x.started * 1000) AS broken_at,
  (f.started + f.duration - x.started) / 3600000 AS hours, x.project_key
FROM broken x LEFT JOIN ended f ON f.job_id = x.job_id AND f.number = x.fixed
