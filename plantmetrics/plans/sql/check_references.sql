SELECT 'downtime_events.shift_log_id' AS reference, CAST(count(DISTINCT downtime_event_id) AS BIGINT) AS violations
  FROM downtime_events WHERE shift_log_id IS NOT NULL AND shift_log_id NOT IN (SELECT shift_log_id FROM shift_log WHERE shift_log_id IS NOT NULL)
UNION ALL SELECT 'production_log.shift_log_id', count(DISTINCT production_log_id)
  FROM production_log WHERE shift_log_id IS NOT NULL AND shift_log_id NOT IN (SELECT shift_log_id FROM shift_log WHERE shift_log_id IS NOT NULL)
UNION ALL SELECT 'quality_log.shift_log_id', count(DISTINCT quality_log_id)
  FROM quality_log WHERE shift_log_id IS NOT NULL AND shift_log_id NOT IN (SELECT shift_log_id FROM shift_log WHERE shift_log_id IS NOT NULL)
UNION ALL SELECT 'shift_log.machine_code', count(DISTINCT shift_log_id)
  FROM shift_log WHERE machine_code IS NOT NULL AND machine_code NOT IN (SELECT machine_code FROM machine_master WHERE machine_code IS NOT NULL)
UNION ALL SELECT 'production_log.product_code', count(DISTINCT production_log_id)
  FROM production_log WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM product_master WHERE product_code IS NOT NULL)
UNION ALL SELECT 'quality_log.product_code', count(DISTINCT quality_log_id)
  FROM quality_log WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM product_master WHERE product_code IS NOT NULL)
UNION ALL SELECT 'downtime_events.downtime_reason_code', count(DISTINCT downtime_event_id)
  FROM downtime_events WHERE downtime_reason_code IS NOT NULL AND downtime_reason_code NOT IN (SELECT reason_code FROM downtime_reasons WHERE reason_code IS NOT NULL)
UNION ALL SELECT 'quality_log.scrap_reason_code', count(DISTINCT quality_log_id)
  FROM quality_log WHERE scrap_reason_code IS NOT NULL AND scrap_reason_code NOT IN (SELECT scrap_reason_code FROM scrap_reasons WHERE scrap_reason_code IS NOT NULL)
