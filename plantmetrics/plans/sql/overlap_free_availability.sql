, cut AS (
    SELECT shift_log_id, is_planned, greatest(epoch_us(start_time), epoch_us(shift_start_time)) AS a,
           least(epoch_us(end_time), epoch_us(shift_end_time)) AS z
    FROM stops JOIN base USING (shift_log_id)
),
edges AS (SELECT shift_log_id, a AS t FROM cut WHERE z > a UNION SELECT shift_log_id, z FROM cut WHERE z > a),
pieces AS (SELECT shift_log_id, t AS a, lead(t) OVER (PARTITION BY shift_log_id ORDER BY t) AS z FROM edges),
covered AS (
    SELECT p.shift_log_id, p.z - p.a AS us, bool_or(c.is_planned) AS planned
    FROM pieces p JOIN cut c ON c.shift_log_id = p.shift_log_id AND c.a <= p.a AND c.z >= p.z AND c.z > c.a
    GROUP BY p.shift_log_id, p.a, p.z
),
figures AS (
    SELECT b.shift_log_id, CAST(b.len_us AS HUGEINT) AS l, CAST(coalesce(c.p, 0) AS HUGEINT) AS p, CAST(coalesce(c.u, 0) AS HUGEINT) AS u,
           CAST(b.len_us - coalesce(d.p_us, 0) AS HUGEINT) AS t,
           CAST(greatest(0, b.len_us - coalesce(d.p_us, 0) - coalesce(d.u_us, 0)) AS HUGEINT) AS o
    FROM base b LEFT JOIN down d USING (shift_log_id)
    LEFT JOIN (SELECT shift_log_id, sum(CASE WHEN planned THEN us END) AS p, sum(CASE WHEN NOT planned THEN us END) AS u
               FROM covered GROUP BY shift_log_id) c USING (shift_log_id)
),
ratios AS (
    SELECT *, CASE WHEN l > p THEN CAST((20000 * (l - p - u) + l - p) // (2 * (l - p)) AS INTEGER) ELSE 0 END AS free,
           CASE WHEN t > 0 THEN CAST((20000 * o + t) // (2 * t) AS INTEGER) ELSE 0 END AS reported
    FROM figures
)
SELECT shift_log_id, CAST(p AS DECIMAL(18,0)) * 0.000001 AS planned_covered_sec, CAST(u AS DECIMAL(18,0)) * 0.000001 AS unplanned_covered_sec,
       free * 0.0001 AS covered_availability, reported * 0.0001 AS reported_availability, (free - reported) * 0.0001 AS difference
FROM ratios
