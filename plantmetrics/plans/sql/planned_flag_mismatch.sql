SELECT s.downtime_reason_code AS reason_code, count(*) AS stop_count,
       count(*) FILTER (WHERE s.is_planned <> r.is_planned) AS mismatched_stops,
       count(*) FILTER (WHERE s.is_planned <> r.is_planned AND s.is_planned) AS mismatched_planned
FROM stops s JOIN reason_dim r ON r.reason_code = s.downtime_reason_code
GROUP BY 1
