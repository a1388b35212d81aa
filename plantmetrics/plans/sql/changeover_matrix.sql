, r AS (
    SELECT machine_code, start_time, production_log_id AS id, product_code AS to_product,
           lag(product_code) OVER (PARTITION BY machine_code ORDER BY start_time, production_log_id) AS from_product
    FROM runs JOIN base USING (shift_log_id)
),
s AS (
    SELECT machine_code, start_time, downtime_event_id AS id,
           CAST((CAST(epoch_us(end_time) - epoch_us(start_time) AS HUGEINT) * 200 + 60000000) // 120000000 AS BIGINT) AS cents
    FROM stops JOIN base USING (shift_log_id)
    WHERE end_time > start_time AND downtime_reason_code IN (SELECT reason_code FROM reason_dim WHERE category = 'Setup')
),
placed AS (
    SELECT DISTINCT ON (s.id) s.cents, r.from_product, r.to_product
    FROM s JOIN r ON r.machine_code = s.machine_code AND r.start_time <= s.start_time
    ORDER BY s.id, r.start_time DESC, r.id DESC
),
both_kinds AS (
    SELECT from_product, to_product, 1 AS run, 0 AS stop, 0 AS cents FROM r
    UNION ALL SELECT from_product, to_product, 0, 1, cents FROM placed
)
SELECT from_product, to_product, CAST(sum(run) AS BIGINT) AS run_count, CAST(sum(stop) AS BIGINT) AS setup_stops,
       CAST(sum(cents) AS DECIMAL(18,0)) * 0.01 AS setup_minutes,
       CAST((2 * sum(cents) + sum(run)) // (2 * sum(run)) AS DECIMAL(18,0)) * 0.01 AS minutes_per_run
FROM both_kinds GROUP BY from_product, to_product
