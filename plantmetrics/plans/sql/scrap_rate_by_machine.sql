, g AS (
  SELECT machine_code, CAST(sum(total_pieces) AS BIGINT) AS total_pieces, CAST(sum(good_pieces) AS BIGINT) AS good_pieces,
         CAST(sum(scrap_pieces) AS BIGINT) AS scrap_pieces
  FROM oee GROUP BY ALL)
SELECT *, CASE WHEN (good_pieces + scrap_pieces) > 0 THEN CAST(CAST((20000 * CAST(scrap_pieces AS HUGEINT) + (good_pieces + scrap_pieces)) // (2 * CAST(good_pieces + scrap_pieces AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) ELSE CAST(0 AS DECIMAL(6,4)) END AS scrap_rate FROM g
