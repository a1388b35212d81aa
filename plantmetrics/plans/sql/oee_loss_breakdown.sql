, terms AS (
    SELECT machine_code, greatest(t_us, 0) AS t, o_us AS o,
           least(CAST(pieces AS HUGEINT) * CAST(c * 100 AS HUGEINT) * 10000, o_us) AS i,
           good, good + scrap AS counted
    FROM oee_parts
)
, parts AS (
    SELECT machine_code, t, t - o AS avail, o - i AS perf,
           i - CASE WHEN counted > 0 THEN (2 * i * good + counted) // (2 * counted) ELSE 0 END AS qual,
           CASE WHEN counted > 0 THEN (2 * i * good + counted) // (2 * counted) ELSE 0 END AS eff
    FROM terms
)
, sums AS (
    SELECT machine_code, CAST(sum(t) AS HUGEINT) AS t, CAST(sum(avail) AS HUGEINT) AS a,
           CAST(sum(perf) AS HUGEINT) AS p, CAST(sum(qual) AS HUGEINT) AS q, CAST(sum(eff) AS HUGEINT) AS e,
           count(*) AS row_count
    FROM parts GROUP BY machine_code
)
SELECT machine_code,
       CAST(CAST((200 * t + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS planned_minutes,
       CAST(CAST((200 * a + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS availability_loss_minutes,
       CAST(CAST((200 * p + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS performance_loss_minutes,
       CAST(CAST((200 * q + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS quality_loss_minutes,
       CAST(CAST((200 * e + 60000000) // 120000000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS effective_minutes,
       CASE WHEN t > 0 THEN CAST(CAST((20000 * a + t) // (2 * t) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS availability_loss_share,
       CASE WHEN t > 0 THEN CAST(CAST((20000 * p + t) // (2 * t) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS performance_loss_share,
       CASE WHEN t > 0 THEN CAST(CAST((20000 * q + t) // (2 * t) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS quality_loss_share,
       CASE WHEN t > 0 THEN CAST(CAST((20000 * e + t) // (2 * t) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE 0 END AS effective_share,
       row_count
FROM sums
