-- Hires per hire year and exits per termination year.
WITH e AS (
  SELECT CAST(year(DateofHire) AS INTEGER) AS year, 1 AS h, 0 AS x FROM /*DASHBOARD_VIEW*/ v
  UNION ALL
  SELECT CAST(year(DateofTermination) AS INTEGER), 0, 1 FROM /*DASHBOARD_VIEW*/ v WHERE is_terminated = 1
)
SELECT year, CAST(sum(h) AS BIGINT) AS hires, CAST(sum(x) AS BIGINT) AS exits
FROM e WHERE year IS NOT NULL GROUP BY year ORDER BY year
