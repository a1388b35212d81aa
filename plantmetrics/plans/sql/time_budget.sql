SELECT b.shift_log_id,
       CAST(CAST(coalesce(d.p_us, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS planned_downtime_sec,
       CAST(CAST(coalesce(d.u_us, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS unplanned_downtime_sec,
       CAST(CAST(b.len_us - coalesce(d.p_us, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS planned_production_time_sec,
       CAST(CAST(greatest(0, b.len_us - coalesce(d.p_us, 0) - coalesce(d.u_us, 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS operating_time_sec
FROM base b LEFT JOIN down d ON d.shift_log_id = b.shift_log_id
