, fail AS (
    SELECT shift_log_id, count(*) FILTER (WHERE NOT is_planned AND end_time > start_time) AS n_fail
    FROM stops GROUP BY shift_log_id
)
, per_shift AS (
    SELECT b.machine_code, CAST(year(b.shift_date) AS INTEGER) AS year, CAST(month(b.shift_date) AS INTEGER) AS month,
           CAST(greatest(0, b.len_us - coalesce(d.p_us, 0) - coalesce(d.u_us, 0)) AS HUGEINT) AS o_us,
           CAST(coalesce(d.u_us, 0) AS HUGEINT) AS u_us, coalesce(f.n_fail, 0) AS n_fail
    FROM base b LEFT JOIN down d ON d.shift_log_id = b.shift_log_id
    LEFT JOIN fail f ON f.shift_log_id = b.shift_log_id
)
, m AS (
    SELECT machine_code, year, month, count(*) AS shift_count, CAST(sum(n_fail) AS BIGINT) AS failures,
           CAST(sum(o_us) AS HUGEINT) AS o, CAST(sum(u_us) AS HUGEINT) AS u
    FROM per_shift GROUP BY machine_code, year, month
)
SELECT machine_code, year, month, shift_count, failures,
       CAST(CAST((200 * o + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS operating_minutes,
       CAST(CAST((200 * u + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS unplanned_minutes,
       CASE WHEN failures > 0 THEN CAST(CAST((200 * o + 60000000 * failures) // (120000000 * failures) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS mtbf_minutes,
       CASE WHEN failures > 0 THEN CAST(CAST((200 * u + 60000000 * failures) // (120000000 * failures) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS mttr_minutes
FROM m
