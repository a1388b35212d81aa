, parts AS (
    SELECT machine_code, date_key // 100 AS ym, CAST(availability_pct * 10000 AS HUGEINT) AS a, CAST(performance_pct * 10000 AS HUGEINT) AS p,
           CAST(quality_pct * 10000 AS HUGEINT) AS q, CAST(oee_pct * 10000 AS HUGEINT) AS o, 1 AS n, 0 AS minutes, 0 AS pieces FROM oee
    UNION ALL
    SELECT machine_code, date_key // 100, NULL, NULL, NULL, NULL, 0, CASE WHEN is_planned THEN 0 ELSE downtime_duration_min END, 0 FROM downtime_fact
    UNION ALL
    SELECT machine_code, date_key // 100, NULL, NULL, NULL, NULL, 0, 0, scrap_pieces FROM scrap_fact
)
SELECT plant_name, ym // 100 AS year, ym % 100 AS month, machine_code,
       CAST((2 * sum(a) + sum(n)) // nullif(2 * sum(n), 0) AS DECIMAL(18,0)) * 0.0001 AS avg_availability,
       CAST((2 * sum(p) + sum(n)) // nullif(2 * sum(n), 0) AS DECIMAL(18,0)) * 0.0001 AS avg_performance,
       CAST((2 * sum(q) + sum(n)) // nullif(2 * sum(n), 0) AS DECIMAL(18,0)) * 0.0001 AS avg_quality,
       CAST((2 * sum(o) + sum(n)) // nullif(2 * sum(n), 0) AS DECIMAL(18,0)) * 0.0001 AS avg_oee,
       CAST(sum(n) AS BIGINT) AS oee_rows, sum(minutes) AS unplanned_minutes, CAST(sum(pieces) AS BIGINT) AS scrap_pieces
FROM parts JOIN machine_dim USING (machine_code) GROUP BY CUBE (plant_name, ym, machine_code)
