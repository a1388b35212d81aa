SELECT shift_log_id, product_code, max(ideal_cycle_time_sec) AS ideal_cycle_time_sec,
       max(cavities) AS max_cavities, CAST(sum(total_strokes) AS BIGINT) AS total_strokes,
       CAST(sum(CAST(total_strokes AS BIGINT) * cavities) AS BIGINT) AS total_pieces
FROM runs GROUP BY shift_log_id, product_code
