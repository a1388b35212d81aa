, dated AS (
    SELECT 'oee' AS fact_name, date_key FROM oee
    UNION ALL SELECT 'downtime', date_key FROM downtime_fact
    UNION ALL SELECT 'scrap', date_key FROM scrap_fact
)
SELECT fact_name, CAST(date_key // 100 AS INTEGER) AS month, count(*) FILTER (WHERE date_key <> 20260315) AS row_count,
       count(*) FILTER (WHERE date_key = 20260315) > 0 AS rewritten
FROM dated GROUP BY ALL HAVING row_count > 0
