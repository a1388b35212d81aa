, p(shift_type, s, e) AS (VALUES ('SHIFT_1', 6, 14), ('SHIFT_2', 14, 22), ('SHIFT_3', 22, 6))
SELECT CAST(d AS DATE) AS shift_date, m.machine_code, p.shift_type,
       CAST(d AS TIMESTAMP) + to_hours(p.s) AS shift_start_time,
       CAST(d AS TIMESTAMP) + CASE WHEN p.e <= p.s THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END + to_hours(p.e) AS shift_end_time
FROM (SELECT DISTINCT machine_code FROM machine_master) m,
     range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS r(d), p
