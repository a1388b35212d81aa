SELECT m.plant_name, o.date_key, CAST(CAST((2 * sum(CAST(o.oee_pct * 10000 AS HUGEINT)) + count(o.oee_pct)) // (2 * count(o.oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee, count(*) AS row_count, count(DISTINCT o.machine_code) AS machine_count
FROM oee o JOIN machine_dim m ON m.machine_code = o.machine_code GROUP BY ALL
