SELECT CAST(row_number() OVER (ORDER BY oee_pct, date_key, machine_code, product_code, shift_type, shift_log_id) AS INTEGER) AS worst_rank,
       date_key, machine_code, product_code, shift_type, shift_log_id, availability_pct, performance_pct, quality_pct, oee_pct
FROM oee
ORDER BY worst_rank
LIMIT 100
