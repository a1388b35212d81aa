, unplanned AS (
    SELECT s.downtime_event_id AS id, b.machine_code, s.downtime_reason_code AS reason, epoch_us(s.start_time) AS s_us, epoch_us(s.end_time) AS e_us
    FROM stops s JOIN base b ON b.shift_log_id = s.shift_log_id
    WHERE NOT s.is_planned AND s.end_time > s.start_time AND s.downtime_reason_code IN (SELECT reason_code FROM downtime_reasons)
)
, pairs AS (
    SELECT a.reason AS first_reason, z.reason AS next_reason, count(DISTINCT a.id) AS n
    FROM unplanned a JOIN unplanned z ON z.machine_code = a.machine_code AND z.s_us BETWEEN a.e_us AND a.e_us + 7200000000
    GROUP BY ALL
)
, ratios AS (
    SELECT first_reason, next_reason, n, (SELECT count(*) FROM unplanned WHERE reason = first_reason) AS first_stops,
           CAST(sum(n) OVER (PARTITION BY next_reason) AS HUGEINT) AS usual, (SELECT CAST(count(*) AS HUGEINT) FROM unplanned) AS every
    FROM pairs
)
SELECT first_reason, next_reason, first_stops, n AS followed_stops,
       CAST(CAST((20000 * n + first_stops) // (2 * first_stops) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS follow_share,
       CAST(CAST((20000 * usual + every) // (2 * every) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS usual_share,
       CAST(CAST((20000 * n * every + first_stops * usual) // (2 * first_stops * usual) AS DECIMAL(22,0)) * 0.0001 AS DECIMAL(18,4)) AS lift
FROM ratios
