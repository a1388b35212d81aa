SELECT shift_log_id, machine_code, shift_type, shift_date,
       CAST(epoch_us(shift_end_time) - epoch_us(shift_start_time) AS DECIMAL(18,0)) * 0.000001 AS shift_duration_sec,
       CAST(coalesce(p_us, 0) AS DECIMAL(18,0)) * 0.000001 AS planned_dt_sec,
       CAST(coalesce(u_us, 0) AS DECIMAL(18,0)) * 0.000001 AS unplanned_dt_sec
FROM shifts LEFT JOIN down USING (shift_log_id) WHERE shift_log_id = 1
