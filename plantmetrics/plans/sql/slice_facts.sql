SELECT o.date_key, o.machine_code, o.product_code, o.shift_type, o.shift_log_id, o.oee_pct
FROM oee o JOIN machine_dim m ON m.machine_code = o.machine_code
WHERE m.plant_name = 'Plant 00' AND o.date_key BETWEEN 20260301 AND 20260331
