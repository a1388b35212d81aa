, gone AS (SELECT shift_log_id FROM shifts WHERE shift_date = DATE '2026-03-15')
SELECT 'shift_log' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE shift_log_id NOT IN (SELECT shift_log_id FROM gone)) AS BIGINT) AS rows_after FROM shifts
UNION ALL SELECT 'downtime_events', count(*), count(*) FILTER (WHERE shift_log_id NOT IN (SELECT shift_log_id FROM gone)) FROM stops
UNION ALL SELECT 'production_log', count(*), count(*) FILTER (WHERE shift_log_id NOT IN (SELECT shift_log_id FROM gone)) FROM runs
UNION ALL SELECT 'quality_log', count(*), count(*) FILTER (WHERE shift_log_id NOT IN (SELECT shift_log_id FROM gone)) FROM counts
