, per AS (
  SELECT s.shift_log_id, count(*) AS logged_stops,
         count(*) FILTER (WHERE s.end_time = s.start_time) AS zero_length_stops,
         count(*) FILTER (WHERE s.downtime_reason_code NOT IN (SELECT reason_code FROM downtime_reasons)) AS unknown_reason_stops
  FROM stops s JOIN base b ON b.shift_log_id = s.shift_log_id GROUP BY s.shift_log_id),
facts AS (
  SELECT s.shift_log_id, count(*) AS fact_stops FROM stops s JOIN base b ON b.shift_log_id = s.shift_log_id
  WHERE s.end_time > s.start_time AND s.downtime_reason_code IN (SELECT reason_code FROM downtime_reasons)
  GROUP BY s.shift_log_id)
SELECT p.shift_log_id, p.logged_stops, p.zero_length_stops, p.unknown_reason_stops, coalesce(f.fact_stops, 0) AS fact_stops
FROM per p LEFT JOIN facts f ON f.shift_log_id = p.shift_log_id
WHERE coalesce(f.fact_stops, 0) < p.logged_stops
