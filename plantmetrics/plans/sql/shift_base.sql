SELECT shift_log_id, shift_date, date_key, machine_code, shift_type,
       CAST(CAST(len_us AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS shift_length_sec
FROM base
