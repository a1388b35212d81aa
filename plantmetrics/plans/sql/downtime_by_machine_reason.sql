SELECT machine_code, reason_code, is_planned, CAST(sum(downtime_duration_min) AS DECIMAL(18,2)) AS minutes, count(*) AS stop_count
FROM downtime_fact GROUP BY ALL
