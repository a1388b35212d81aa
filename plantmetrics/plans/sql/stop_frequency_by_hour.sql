, per AS (
    SELECT b.machine_code, CAST((epoch_us(s.start_time) // 3600000000) % 24 AS INTEGER) AS hour_of_day,
           count(*) AS unplanned_stops,
           CAST(sum(epoch_us(s.end_time) - epoch_us(s.start_time)) AS HUGEINT) AS us
    FROM stops s JOIN base b ON b.shift_log_id = s.shift_log_id
    WHERE NOT s.is_planned AND s.end_time > s.start_time
    GROUP BY b.machine_code, hour_of_day
)
SELECT machine_code, hour_of_day, unplanned_stops,
       CAST(CAST((200 * us + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS unplanned_minutes,
       CAST(CAST((20000 * us + tot) // (2 * tot) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS share_of_machine_minutes
FROM (SELECT *, sum(us) OVER (PARTITION BY machine_code) AS tot FROM per)
