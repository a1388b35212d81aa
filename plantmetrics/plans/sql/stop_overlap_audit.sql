, flagged AS (
  SELECT s.downtime_event_id, s.shift_log_id,
         EXISTS (SELECT 1 FROM stops o WHERE o.shift_log_id = s.shift_log_id AND o.downtime_event_id <> s.downtime_event_id
                 AND greatest(o.start_time, s.start_time) < least(o.end_time, s.end_time)) AS overlaps_other,
         (s.start_time < h.shift_start_time OR s.end_time > h.shift_end_time) AS outside_shift
  FROM stops s JOIN shifts h ON h.shift_log_id = s.shift_log_id)
SELECT * FROM flagged WHERE overlaps_other OR outside_shift
