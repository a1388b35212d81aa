, seen AS (
    SELECT 'shift_log.machine_code' AS reference, machine_code AS code, shift_log_id FROM shifts
    UNION ALL SELECT 'production_log.product_code', product_code, shift_log_id FROM runs
    UNION ALL SELECT 'quality_log.product_code', product_code, shift_log_id FROM counts
    UNION ALL SELECT 'downtime_events.downtime_reason_code', downtime_reason_code, shift_log_id FROM stops
    UNION ALL SELECT 'quality_log.scrap_reason_code', scrap_reason_code, shift_log_id FROM counts
),
known AS (
    SELECT 'shift_log.machine_code' AS reference, machine_code AS code FROM machine_master
    UNION SELECT 'production_log.product_code', product_code FROM product_master
    UNION SELECT 'quality_log.product_code', product_code FROM product_master
    UNION SELECT 'downtime_events.downtime_reason_code', reason_code FROM downtime_reasons
    UNION SELECT 'quality_log.scrap_reason_code', scrap_reason_code FROM scrap_reasons
),
meant AS (
    SELECT reference, lower(trim(code, ' ')) AS plain, min(code) AS suggested_code FROM known GROUP BY ALL HAVING count(*) = 1
)
SELECT s.reference, s.code, count(*) AS row_count, count(DISTINCT s.shift_log_id) AS shift_count, any_value(m.suggested_code) AS suggested_code
FROM seen s ANTI JOIN known k ON k.reference = s.reference AND k.code = s.code
LEFT JOIN meant m ON m.reference = s.reference AND m.plain = lower(trim(s.code, ' '))
WHERE s.code IS NOT NULL GROUP BY s.reference, s.code
