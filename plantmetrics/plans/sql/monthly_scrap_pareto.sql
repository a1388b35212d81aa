, g AS (
  SELECT year, month, scrap_reason_code, CAST(sum(scrap_pieces) AS BIGINT) AS pieces, count(*) AS entry_count FROM (SELECT *, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month FROM scrap_fact) GROUP BY ALL),
w AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY pieces DESC, scrap_reason_code) AS INTEGER) AS pareto_rank,
         sum(CAST(pieces * 1 AS HUGEINT)) OVER (PARTITION BY year, month) AS total_units,
         sum(CAST(pieces * 1 AS HUGEINT)) OVER (PARTITION BY year, month ORDER BY pieces DESC, scrap_reason_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_units
  FROM g)
SELECT year, month, scrap_reason_code, pieces, entry_count, pareto_rank,
       CASE WHEN (total_units) > 0 THEN CAST(CAST((20000 * CAST(CAST(pieces * 1 AS HUGEINT) AS HUGEINT) + (total_units)) // (2 * CAST(total_units AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS share,
       CASE WHEN (total_units) > 0 THEN CAST(CAST((20000 * CAST(cum_units AS HUGEINT) + (total_units)) // (2 * CAST(total_units AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS cumulative_share
FROM w
