SELECT 'oee' AS fact_name, CAST(count(*) AS BIGINT) AS row_count FROM oee
UNION ALL SELECT 'downtime', count(*) FROM downtime_fact
UNION ALL SELECT 'scrap', count(*) FROM scrap_fact
