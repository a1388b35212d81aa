SELECT product_code, machine_code, CAST(CAST((2 * sum(CAST(performance_pct * 10000 AS HUGEINT)) + count(performance_pct)) // (2 * count(performance_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_performance, CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee, count(*) AS row_count,
       CAST(sum(total_pieces) AS BIGINT) AS total_pieces, CAST(sum(good_pieces) AS BIGINT) AS good_pieces
FROM oee GROUP BY ALL
