, g AS (
  SELECT product_code, scrap_reason_code, CAST(sum(scrap_pieces) AS BIGINT) AS pieces, count(*) AS entry_count
  FROM scrap_fact GROUP BY ALL)
SELECT *, CASE WHEN (sum(pieces) OVER (PARTITION BY product_code)) > 0 THEN CAST(CAST((20000 * CAST(pieces AS HUGEINT) + (sum(pieces) OVER (PARTITION BY product_code))) // (2 * CAST(sum(pieces) OVER (PARTITION BY product_code) AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS share_of_product FROM g
