SELECT shift_log_id,
       CAST(CAST(p_us AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS planned_downtime_sec,
       CAST(CAST(u_us AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS unplanned_downtime_sec
FROM down
