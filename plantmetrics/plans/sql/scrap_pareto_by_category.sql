, g AS (
  SELECT category, CAST(sum(scrap_pieces) AS BIGINT) AS pieces, count(*) AS entry_count FROM (SELECT f.*, r.category FROM scrap_fact f JOIN defect_dim r USING (scrap_reason_code)) GROUP BY ALL),
w AS (
  SELECT *, CAST(row_number() OVER (ORDER BY pieces DESC, category) AS INTEGER) AS pareto_rank,
         sum(CAST(pieces * 1 AS HUGEINT)) OVER () AS total_units,
         sum(CAST(pieces * 1 AS HUGEINT)) OVER (ORDER BY pieces DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_units
  FROM g)
SELECT category, pieces, entry_count, pareto_rank,
       CASE WHEN (total_units) > 0 THEN CAST(CAST((20000 * CAST(CAST(pieces * 1 AS HUGEINT) AS HUGEINT) + (total_units)) // (2 * CAST(total_units AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS share,
       CASE WHEN (total_units) > 0 THEN CAST(CAST((20000 * CAST(cum_units AS HUGEINT) + (total_units)) // (2 * CAST(total_units AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS cumulative_share
FROM w
