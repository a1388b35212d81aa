SELECT count(*) AS orphan_rows FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.shift_log_id = c.shift_log_id AND r.product_code = c.product_code)
