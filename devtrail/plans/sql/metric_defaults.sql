SELECT metric_type AS base_name, CAST(CASE WHEN direction = '>' THEN 1 ELSE -1 END AS INTEGER) AS direction,
       target AS target_value, near_target AS low_target_value, default_scale AS scale
FROM metric_types
