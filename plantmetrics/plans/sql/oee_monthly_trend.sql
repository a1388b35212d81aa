, g AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
         CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee, count(*) AS row_count
  FROM oee GROUP BY ALL)
SELECT year, month, avg_oee, row_count,
       CAST(avg_oee - lag(avg_oee) OVER (ORDER BY year, month) AS DECIMAL(6,4)) AS change_from_previous,
       CAST(avg_oee - first_value(avg_oee) OVER (ORDER BY year, month) AS DECIMAL(6,4)) AS change_from_first
FROM g
