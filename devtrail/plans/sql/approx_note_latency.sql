SELECT dialect, quantile_disc(epoch(landed_at - created_at), 0.5) AS p50_seconds,
       quantile_disc(epoch(landed_at - created_at), 0.95) AS p95_seconds
FROM (SELECT DISTINCT * FROM review_notes) GROUP BY dialect
