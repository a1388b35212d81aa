SELECT 'shift_log' AS table_name, count(*) AS row_count FROM shifts
UNION ALL SELECT 'downtime_events', count(*) FROM stops
UNION ALL SELECT 'production_log', count(*) FROM runs
UNION ALL SELECT 'quality_log', count(*) FROM counts
