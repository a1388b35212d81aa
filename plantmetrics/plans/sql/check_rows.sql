, sl AS (SELECT DISTINCT shift_log_id, shift_date, shift_type, machine_code, shift_start_time, shift_end_time, operator_id FROM shift_log),
de AS (SELECT DISTINCT downtime_event_id, shift_log_id, start_time, end_time, is_planned, downtime_reason_code FROM downtime_events),
pl AS (SELECT DISTINCT production_log_id, shift_log_id, product_code, ideal_cycle_time_sec, cavities, total_strokes, start_time, end_time FROM production_log),
ql AS (SELECT DISTINCT quality_log_id, shift_log_id, product_code, good_pieces, scrap_pieces, scrap_reason_code FROM quality_log)
SELECT 'shift_log' AS table_name, rule_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT count(*) FILTER (WHERE shift_log_id IS NULL OR shift_date IS NULL OR shift_type IS NULL OR machine_code IS NULL OR shift_start_time IS NULL OR shift_end_time IS NULL) AS not_null,
         count(*) FILTER (WHERE NOT (shift_end_time > shift_start_time)) AS end_after_start,
         count(*) FILTER (WHERE shift_type NOT IN ('SHIFT_1', 'SHIFT_2', 'SHIFT_3')) AS shift_type_valid,
         count(*) FILTER (WHERE length(shift_type) > 10) AS shift_type_length,
         count(*) FILTER (WHERE length(machine_code) > 50) AS machine_code_length,
         count(*) FILTER (WHERE length(operator_id) > 50) AS operator_id_length
  FROM sl) UNPIVOT (violations FOR rule_name IN (not_null, end_after_start, shift_type_valid, shift_type_length, machine_code_length, operator_id_length))
UNION ALL
SELECT 'downtime_events', rule_name, CAST(violations AS BIGINT) FROM (
  SELECT count(*) FILTER (WHERE downtime_event_id IS NULL OR shift_log_id IS NULL OR start_time IS NULL OR end_time IS NULL OR is_planned IS NULL OR downtime_reason_code IS NULL) AS not_null,
         count(*) FILTER (WHERE end_time < start_time) AS end_not_before_start,
         count(*) FILTER (WHERE length(downtime_reason_code) > 50) AS reason_code_length
  FROM de) UNPIVOT (violations FOR rule_name IN (not_null, end_not_before_start, reason_code_length))
UNION ALL
SELECT 'production_log', rule_name, CAST(violations AS BIGINT) FROM (
  SELECT count(*) FILTER (WHERE production_log_id IS NULL OR shift_log_id IS NULL OR product_code IS NULL OR ideal_cycle_time_sec IS NULL OR cavities IS NULL OR total_strokes IS NULL OR start_time IS NULL OR end_time IS NULL) AS not_null,
         count(*) FILTER (WHERE end_time < start_time) AS end_not_before_start,
         count(*) FILTER (WHERE total_strokes < 0) AS strokes_non_negative,
         count(*) FILTER (WHERE NOT (cavities > 0)) AS cavities_positive,
         count(*) FILTER (WHERE NOT (ideal_cycle_time_sec > 0)) AS cycle_time_positive,
         count(*) FILTER (WHERE length(product_code) > 50) AS product_code_length
  FROM pl) UNPIVOT (violations FOR rule_name IN (not_null, end_not_before_start, strokes_non_negative, cavities_positive, cycle_time_positive, product_code_length))
UNION ALL
SELECT 'quality_log', rule_name, CAST(violations AS BIGINT) FROM (
  SELECT count(*) FILTER (WHERE quality_log_id IS NULL OR shift_log_id IS NULL OR product_code IS NULL OR good_pieces IS NULL OR scrap_pieces IS NULL) AS not_null,
         count(*) FILTER (WHERE good_pieces < 0) AS good_non_negative,
         count(*) FILTER (WHERE scrap_pieces < 0) AS scrap_non_negative,
         count(*) FILTER (WHERE length(product_code) > 50) AS product_code_length,
         count(*) FILTER (WHERE length(scrap_reason_code) > 50) AS scrap_reason_code_length
  FROM ql) UNPIVOT (violations FOR rule_name IN (not_null, good_non_negative, scrap_non_negative, product_code_length, scrap_reason_code_length))
