, rows AS (
  SELECT 'shift_log' AS table_name, shift_log_id, created_at FROM shifts
  UNION ALL SELECT 'downtime_events', shift_log_id, created_at FROM stops
  UNION ALL SELECT 'production_log', shift_log_id, created_at FROM runs
  UNION ALL SELECT 'quality_log', shift_log_id, created_at FROM counts)
SELECT r.table_name, CAST(year(s.shift_date) AS INTEGER) AS year, CAST(month(s.shift_date) AS INTEGER) AS month,
       count(*) AS row_count,
       count(*) FILTER (WHERE r.created_at > s.shift_end_time + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE r.created_at IS NULL) AS unknown_load_time
FROM rows r JOIN shifts s ON s.shift_log_id = r.shift_log_id
GROUP BY ALL
