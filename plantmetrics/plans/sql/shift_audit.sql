SELECT s.shift_log_id,
       CAST(CAST(epoch_us(s.shift_end_time) - epoch_us(s.shift_start_time) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS shift_length_sec,
       CAST(CAST(coalesce(d.p_us, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS planned_downtime_sec,
       CAST(CAST(coalesce(d.u_us, 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS unplanned_downtime_sec,
       CAST(coalesce(d.n_stops, 0) AS BIGINT) AS stop_count
FROM shifts s LEFT JOIN down d ON d.shift_log_id = s.shift_log_id
