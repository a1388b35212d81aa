, t AS (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM oee)
SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, CAST(CAST((2 * sum(CAST(oee_pct * 10000 AS HUGEINT)) + count(oee_pct)) // (2 * count(oee_pct)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS avg_oee, count(*) AS row_count
FROM t GROUP BY ALL
