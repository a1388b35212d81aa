SELECT 'date' AS dimension_name, CAST(count(*) AS BIGINT) AS row_count FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
UNION ALL SELECT 'machine', count(DISTINCT machine_code) FROM machine_master
UNION ALL SELECT 'product', count(DISTINCT product_code) FROM product_master
UNION ALL SELECT 'downtime_reason', count(DISTINCT reason_code) FROM downtime_reasons
UNION ALL SELECT 'scrap_reason', count(DISTINCT scrap_reason_code) FROM scrap_reasons
