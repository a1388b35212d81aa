-- Admitted staging in DuckDB: copies collapsed by id, row rules applied,
-- children kept only when their shift is admitted.  Every reference query
-- continues this WITH list.
WITH shifts AS (
    SELECT DISTINCT ON (shift_log_id) *
    FROM shift_log
    WHERE shift_log_id IS NOT NULL AND shift_date IS NOT NULL AND shift_type IS NOT NULL
      AND machine_code IS NOT NULL AND shift_start_time IS NOT NULL AND shift_end_time IS NOT NULL
      AND shift_end_time > shift_start_time
      AND shift_type IN ('SHIFT_1', 'SHIFT_2', 'SHIFT_3')
      AND length(shift_type) <= 10
      AND length(machine_code) <= 50
      AND coalesce(length(operator_id) <= 50, TRUE)
),
stops AS (
    SELECT DISTINCT ON (downtime_event_id) *
    FROM downtime_events
    WHERE downtime_event_id IS NOT NULL AND shift_log_id IS NOT NULL AND start_time IS NOT NULL
      AND end_time IS NOT NULL AND is_planned IS NOT NULL AND downtime_reason_code IS NOT NULL
      AND end_time >= start_time
      AND length(downtime_reason_code) <= 50
      AND shift_log_id IN (SELECT shift_log_id FROM shifts)
),
runs AS (
    SELECT DISTINCT ON (production_log_id) *
    FROM production_log
    WHERE production_log_id IS NOT NULL AND shift_log_id IS NOT NULL AND product_code IS NOT NULL
      AND ideal_cycle_time_sec IS NOT NULL AND cavities IS NOT NULL AND total_strokes IS NOT NULL
      AND start_time IS NOT NULL AND end_time IS NOT NULL
      AND end_time >= start_time AND total_strokes >= 0 AND cavities > 0
      AND ideal_cycle_time_sec > 0 AND length(product_code) <= 50
      AND shift_log_id IN (SELECT shift_log_id FROM shifts)
),
counts AS (
    SELECT DISTINCT ON (quality_log_id) *
    FROM quality_log
    WHERE quality_log_id IS NOT NULL AND shift_log_id IS NOT NULL AND product_code IS NOT NULL
      AND good_pieces IS NOT NULL AND scrap_pieces IS NOT NULL
      AND good_pieces >= 0 AND scrap_pieces >= 0 AND length(product_code) <= 50
      AND coalesce(length(scrap_reason_code) <= 50, TRUE)
      AND shift_log_id IN (SELECT shift_log_id FROM shifts)
),
base AS (
    SELECT shift_log_id, shift_date, CAST(strftime(shift_date, '%Y%m%d') AS INTEGER) AS date_key,
           machine_code, shift_type, shift_start_time, shift_end_time, operator_id,
           epoch_us(shift_end_time) - epoch_us(shift_start_time) AS len_us
    FROM shifts
    WHERE machine_code IN (SELECT machine_code FROM machine_master)
),
down AS (
    SELECT shift_log_id,
           coalesce(sum(CASE WHEN is_planned THEN epoch_us(end_time) - epoch_us(start_time) END), 0) AS p_us,
           coalesce(sum(CASE WHEN NOT is_planned THEN epoch_us(end_time) - epoch_us(start_time) END), 0) AS u_us,
           count(*) AS n_stops
    FROM stops GROUP BY shift_log_id
),
oee_parts AS (
    SELECT b.date_key, b.machine_code, p.product_code, b.shift_type, b.shift_log_id,
           CAST(b.len_us - coalesce(d.p_us, 0) AS HUGEINT) AS t_us,
           CAST(greatest(0, b.len_us - coalesce(d.p_us, 0) - coalesce(d.u_us, 0)) AS HUGEINT) AS o_us,
           CAST(coalesce(d.p_us, 0) AS HUGEINT) AS p_us,
           CAST(coalesce(d.u_us, 0) AS HUGEINT) AS u_us,
           p.strokes, p.pieces, CAST(coalesce(q.good, 0) AS HUGEINT) AS good,
           CAST(coalesce(q.scrap, 0) AS HUGEINT) AS scrap, p.c
    FROM base b
    JOIN (SELECT shift_log_id, product_code, max(ideal_cycle_time_sec) AS c,
                 sum(total_strokes) AS strokes, sum(CAST(total_strokes AS BIGINT) * cavities) AS pieces
          FROM runs GROUP BY shift_log_id, product_code) p ON p.shift_log_id = b.shift_log_id
    LEFT JOIN down d ON d.shift_log_id = b.shift_log_id
    LEFT JOIN (SELECT shift_log_id, product_code, sum(good_pieces) AS good, sum(scrap_pieces) AS scrap
               FROM counts GROUP BY shift_log_id, product_code) q
           ON q.shift_log_id = p.shift_log_id AND q.product_code = p.product_code
    WHERE p.product_code IN (SELECT product_code FROM product_master)
),
oee AS (
    SELECT date_key, machine_code, product_code, shift_type, shift_log_id,
           CAST(CAST(sign(t_us) * ((abs(t_us) + 5000) // 10000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS planned_production_time_sec,
           CAST(CAST((o_us + 5000) // 10000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS operating_time_sec,
           CAST(CAST((p_us + 5000) // 10000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS planned_downtime_sec,
           CAST(CAST((u_us + 5000) // 10000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS unplanned_downtime_sec,
           CAST(strokes AS INTEGER) AS total_strokes, CAST(pieces AS INTEGER) AS total_pieces,
           CAST(good AS INTEGER) AS good_pieces, CAST(scrap AS INTEGER) AS scrap_pieces,
           CAST(c AS DECIMAL(8,2)) AS ideal_cycle_time_sec,
           CASE WHEN t_us > 0 THEN CAST(CAST((20000 * o_us + t_us) // (2 * t_us) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS availability_pct,
           CASE WHEN o_us > 0 THEN CAST(CAST((20000 * i_us + o_us) // (2 * o_us) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS performance_pct,
           CASE WHEN good + scrap > 0 THEN CAST(CAST((20000 * good + good + scrap) // (2 * (good + scrap)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS quality_pct,
           CASE WHEN t_us * (good + scrap) > 0 THEN CAST(CAST((20000 * i_us * good + t_us * (good + scrap)) // (2 * t_us * (good + scrap)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS oee_pct
    FROM (SELECT *, least(CAST(pieces AS HUGEINT) * CAST(c * 100 AS HUGEINT) * 10000, o_us) AS i_us FROM oee_parts)
),
downtime_fact AS (
    SELECT b.date_key, b.machine_code, s.downtime_reason_code AS reason_code, b.shift_type,
           CAST(CAST((CAST(epoch_us(s.end_time) - epoch_us(s.start_time) AS HUGEINT) * 200 + 60000000) // 120000000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) AS downtime_duration_min,
           s.is_planned
    FROM stops s JOIN base b ON b.shift_log_id = s.shift_log_id
    WHERE s.end_time > s.start_time
      AND s.downtime_reason_code IN (SELECT reason_code FROM downtime_reasons)
),
scrap_fact AS (
    SELECT b.date_key, b.machine_code, c.product_code, c.scrap_reason_code, b.shift_type, c.scrap_pieces
    FROM counts c JOIN base b ON b.shift_log_id = c.shift_log_id
    WHERE c.scrap_pieces > 0
      AND c.product_code IN (SELECT product_code FROM product_master)
      AND c.scrap_reason_code IN (SELECT scrap_reason_code FROM scrap_reasons)
),
machine_dim AS (
    SELECT DISTINCT ON (machine_code) machine_code, machine_name, line_name, workshop_name,
           coalesce(plant_name, 'Main Plant') AS plant_name, coalesce(is_active, TRUE) AS is_active
    FROM machine_master
    ORDER BY machine_code, registered_at, machine_name
),
reason_dim AS (
    SELECT DISTINCT ON (reason_code) reason_code, reason_name, category, is_planned
    FROM downtime_reasons
    ORDER BY reason_code, listed_at, reason_name
),
defect_dim AS (
    SELECT DISTINCT ON (scrap_reason_code) scrap_reason_code, scrap_reason_name, category
    FROM scrap_reasons
    ORDER BY scrap_reason_code, listed_at, scrap_reason_name
)
