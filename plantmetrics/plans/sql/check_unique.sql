, k AS (
  SELECT 'shift_log' AS table_name, 'shift_log_id' AS key_name, count(*) AS n FROM shift_log GROUP BY shift_log_id
  UNION ALL SELECT 'downtime_events', 'downtime_event_id', count(*) FROM downtime_events GROUP BY downtime_event_id
  UNION ALL SELECT 'production_log', 'production_log_id', count(*) FROM production_log GROUP BY production_log_id
  UNION ALL SELECT 'quality_log', 'quality_log_id', count(*) FROM quality_log GROUP BY quality_log_id
  UNION ALL SELECT 'machine_master', 'machine_code', count(*) FROM machine_master GROUP BY machine_code
  UNION ALL SELECT 'product_master', 'product_code', count(*) FROM product_master GROUP BY product_code
  UNION ALL SELECT 'downtime_reasons', 'reason_code', count(*) FROM downtime_reasons GROUP BY reason_code
  UNION ALL SELECT 'scrap_reasons', 'scrap_reason_code', count(*) FROM scrap_reasons GROUP BY scrap_reason_code
  UNION ALL SELECT 'shift_log', 'shift_date+machine_code+shift_type', count(*) FROM shifts GROUP BY shift_date, machine_code, shift_type
  UNION ALL SELECT 'oee_by_shift', 'date_key+machine_code+product_code+shift_type', count(*) FROM oee GROUP BY date_key, machine_code, product_code, shift_type
)
SELECT table_name, key_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_values,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_involved
FROM k GROUP BY table_name, key_name
