, t AS (
  SELECT o.*, g.tier_name FROM oee o LEFT JOIN machine_groups g ON g.machine_code = o.machine_code),
per_machine AS (
  SELECT tier_name, machine_code, CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee FROM t GROUP BY ALL),
spread AS (
  SELECT tier_name, count(*) AS machine_count, max(avg_oee) AS best_machine_oee, min(avg_oee) AS worst_machine_oee
  FROM per_machine GROUP BY ALL),
per_tier AS (
  SELECT tier_name, CAST(CAST((2 * sum(CAST(availability_pct * 10000 AS HUGEINT)) + count(availability_pct)) // (2 * count(availability_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_availability,
       CAST(CAST((2 * sum(CAST(performance_pct * 10000 AS HUGEINT)) + count(performance_pct)) // (2 * count(performance_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_performance,
       CAST(CAST((2 * sum(CAST(quality_pct * 10000 AS HUGEINT)) + count(quality_pct)) // (2 * count(quality_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_quality,
       CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee FROM t GROUP BY ALL)
SELECT p.*, s.machine_count, s.best_machine_oee, s.worst_machine_oee,
       CAST(s.best_machine_oee - s.worst_machine_oee AS DECIMAL(6,4)) AS oee_gap
FROM per_tier p JOIN spread s ON p.tier_name IS NOT DISTINCT FROM s.tier_name
