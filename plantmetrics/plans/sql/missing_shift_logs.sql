, cal AS (
  SELECT m.machine_code, CAST(d AS DATE) AS shift_date, t.shift_type
  FROM (SELECT DISTINCT machine_code FROM machine_master) m,
       range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS r(d),
       (VALUES ('SHIFT_1'), ('SHIFT_2'), ('SHIFT_3')) t(shift_type)),
slots AS (
  SELECT c.machine_code, c.shift_date,
         EXISTS (SELECT 1 FROM base b WHERE b.machine_code = c.machine_code AND b.shift_date = c.shift_date AND b.shift_type = c.shift_type) AS logged
  FROM cal c)
SELECT machine_code, CAST(year(shift_date) AS INTEGER) AS year, CAST(month(shift_date) AS INTEGER) AS month,
       count(*) AS scheduled_shifts, count(*) FILTER (WHERE logged) AS logged_shifts,
       count(*) FILTER (WHERE NOT logged) AS missing_shifts
FROM slots GROUP BY ALL
