SELECT shift_log_id, product_code, CAST(sum(good_pieces) AS BIGINT) AS good_pieces,
       CAST(sum(scrap_pieces) AS BIGINT) AS scrap_pieces
FROM counts GROUP BY shift_log_id, product_code
