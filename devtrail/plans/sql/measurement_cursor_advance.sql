WITH r AS (
  SELECT metric_uuid, "end", row_number() OVER (PARTITION BY metric_uuid ORDER BY "end", measurement_id) AS rn,
         count(*) OVER (PARTITION BY metric_uuid) AS n
  FROM quality_measurements
), c AS (
  SELECT metric_uuid, max("end") FILTER (WHERE rn = (n + 1) // 2) AS old_cursor FROM r GROUP BY metric_uuid
)
SELECT c.metric_uuid, count(*) FILTER (WHERE r."end" > c.old_cursor) AS kept, c.old_cursor,
       coalesce(max(r."end") FILTER (WHERE r."end" > c.old_cursor), c.old_cursor) AS new_cursor
FROM c JOIN r ON c.metric_uuid = r.metric_uuid GROUP BY c.metric_uuid, c.old_cursor
