SELECT CAST(CAST((2 * sum(CAST(availability_pct * 10000 AS HUGEINT)) + count(availability_pct)) // (2 * count(availability_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_availability,
       CAST(CAST((2 * sum(CAST(performance_pct * 10000 AS HUGEINT)) + count(performance_pct)) // (2 * count(performance_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_performance,
       CAST(CAST((2 * sum(CAST(quality_pct * 10000 AS HUGEINT)) + count(quality_pct)) // (2 * count(quality_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_quality,
       CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee,
       count(*) AS row_count
FROM oee
