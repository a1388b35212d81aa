SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month, r.category,
       CAST(sum(f.downtime_duration_min) AS DECIMAL(18,2)) AS minutes, count(*) AS stop_count
FROM downtime_fact f JOIN reason_dim r USING (reason_code) WHERE NOT f.is_planned GROUP BY ALL
